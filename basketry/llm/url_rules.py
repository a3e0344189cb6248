"""Judge URLs by lists of blocked and allowed hosts and paths.

Every URL expands into expressions of a host suffix and a path prefix, as the
look-ups of safe-browsing lists do. The expressions meet the rules in an
equi-join on the first 32 bits of their digest; the full digest confirms a
match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from basketry.llm.columns import put_back, set_aside

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")
    )


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns host, path and verdict. A rule fits its host and
    all subdomains if the URL's path starts with the rule's. The rule with most
    characters wins, then the one with the longer host, then a block. Without a
    matching rule ``rule`` is null and the verdict is ``default``; so it is for
    null URLs and those without ``://``, whose host and path are empty. Columns
    of ``pages`` named like the added ones are replaced.
    """
    pages, own = set_aside(pages)
    url_col = own.get(url_col, url_col)
    listed = (
        rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
        .select(
            F.concat("host", "path").alias("_rule"),
            F.length("host").alias("_host_length"),
            "verdict",
            _digest(F.col("host"), F.col("path")).alias("_rule_digest"),
            F.length("path").alias("_path_length"),
        )
        .distinct()
    )
    # only as many path prefixes as the rules have path lengths
    lengths = sorted(r[0] for r in listed.select("_path_length").distinct().collect())
    urls = pages.select(F.col(url_col).alias("_url")).distinct()
    parts = urls.select("_url", url_host(F.col("_url")).alias("h"), url_path(F.col("_url")).alias("p"))
    labels = F.split("h", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    prefixes = F.array_distinct(
        F.transform(
            F.filter(F.array(*map(F.lit, lengths or [0])), lambda n: n <= F.length("p")),
            lambda n: F.substring(F.col("p"), F.lit(1), n),
        )
    )
    expressions = (
        parts.select("_url", F.explode(suffixes).alias("h"), prefixes.alias("prefixes"))
        .select("_url", "h", F.explode("prefixes").alias("p"))
        .select("_url", _digest(F.col("h"), F.col("p")).alias("_digest"))
    )
    best = (
        expressions.join(listed, _short(F.col("_digest")) == _short(F.col("_rule_digest")))
        .where("_digest = _rule_digest")
        .groupBy("_url")
        .agg(
            F.max(
                F.struct(F.length("_rule"), "_host_length", F.col("verdict") == BLOCK, "_rule", "verdict")
            ).alias("_best")
        )
    )
    added = {
        "host": url_host(F.col(url_col)),
        "path": url_path(F.col(url_col)),
        "rule": F.col("_best._rule"),
        "verdict": F.coalesce("_best.verdict", F.lit(default)),
    }
    judged = pages.join(best, F.col(url_col) == F.col("_url"), "left").withColumns(added)
    return put_back(judged.drop("_url", "_best"), own)
