"""Judge text quality by how far its make-up is from ordinary text.

Two histograms describe a document: the classes of its characters and its use
of common words. Each is compared with the same histogram of a language's
documents by the Jensen-Shannon distance (0: equal, 1: nothing in common). The
common words of a language are counted in its documents. A document is refused
if it is far, in either histogram, from the language whose words are nearest.
Short documents say too little for that and are judged by the base rules alone.
Everything is plain Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from basketry.llm.columns import put_back, set_aside

#: Patterns of the character classes that are counted; letters are the rest.
CLASSES = {
    "digits": "[0-9]",
    "capitals": r"\p{Lu}",
    "marks": "[.,;:!?'\"()-]",
    "symbols": "[#*$%&|<>]",
    "codes": r"[{}\[\]=/\\_~^+@]",
}
#: What judging adds to a table.
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "base_failed", "kept", "class_distance", "word_distance",
)
_POSITION_BITS = 30  # no text holds more words than that
#: Small letters and blanks, most of any text; taken out before classes are counted.
_PLAIN = "[a-z\\x20à-öø-ÿ]+"
_BLANKS = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    most_repeated: int = 50  # percent of words in repeated windows of three
    #: Words from which on the histograms are compared.
    min_words_compared: int = 100
    class_distance: float = 0.28
    word_distance: float = 0.36


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern, -1)) - 1


def _add_repeated_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in windows of three words found twice or more.

    Windows are sorted by hash, with their position in the low bits. Equal
    neighbours are confirmed by their words, and the covered positions summed.
    """
    low = f"{(1 << _POSITION_BITS) - 1}L"
    windows = """
        transform(if(size(_words) < 3, array(), sequence(0, size(_words) - 3)),
                  i -> xxhash64(_words[i], _words[i + 1], _words[i + 2]))
    """
    keys = f"""
        if(size(array_distinct(_windows)) = size(_windows), array(),
           sort_array(transform(_windows, (hash, i) -> (hash & ~{low}) | i)))
    """
    # equal high bits leave nothing but low bits in the exclusive or
    alike = f"""
        sort_array(transform(
          filter(_keys, (k, i) -> (k ^ get(_keys, i - 1)) BETWEEN 0 AND {low}
                               OR (k ^ get(_keys, i + 1)) BETWEEN 0 AND {low}),
          k -> named_struct(
            'window', array_join(slice(_words, int(k & {low}) + 1, 3), ' '), 'at', int(k & {low}))))
    """
    starts = """
        sort_array(transform(
          filter(_alike, (w, i) -> w.window = get(_alike, i - 1).window
                                OR w.window = get(_alike, i + 1).window),
          w -> w.at))
    """
    covered = """
        aggregate(transform(_starts, (s, i) -> least(3, coalesce(get(_starts, i + 1) - s, 3))),
                  0L, (sum, n) -> sum + n)
    """
    df = df.withColumn("_windows", F.expr(windows)).withColumn("_keys", F.expr(keys))
    df = df.withColumn("_alike", F.expr(alike))
    df = df.withColumn("_starts", F.expr(starts)).withColumn("n_repeat_words", F.expr(covered))
    return df.drop("_windows", "_keys", "_alike", "_starts")


def _with_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds the text, its words, their number and characters, and those of each character class."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    df = docs.withColumn("_text", text)
    df = df.withColumn("_words", F.filter(F.split("_text", _BLANKS), lambda w: w != ""))
    df = df.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "_rest": F.regexp_replace("_text", _PLAIN, ""),
        }
    )
    df = df.withColumn("_counted", F.array(*[_count(F.col("_rest"), p) for p in CLASSES.values()]))
    letters = F.col("word_chars") - F.aggregate("_counted", F.lit(0), lambda a, b: a + b)
    return df.withColumn(
        "_classes",
        F.concat(F.array(F.greatest(letters, F.lit(0)).cast("double")), F.col("_counted").cast("array<double>")),
    )


@dataclass(frozen=True)
class LanguageReference:
    """Shares of the character classes and of common words in a language's documents."""

    lang: str
    classes: list[float]
    words: dict[str, float]


def language_references(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", common: float = 0.002
) -> list[LanguageReference]:
    """What the documents of each language are made of, counted over all of them.

    Words of letters that make up the share ``common`` of a language's words or
    more, in lower case, are common. There are at most ``1 / common`` of them in
    a language, whatever its size. Documents without a language are left out, and
    so are languages without a word.
    """
    known = docs.where(F.col(lang_col).isNotNull())
    known = known.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    sums = [F.sum(F.col("_classes")[i]) for i in range(1 + len(CLASSES))]
    rows = (
        _with_counts(known, "text").groupBy("lang")
        .agg(F.sum("n_words").alias("n"), F.array(*sums).alias("classes"))
        .where("n > 0").orderBy("lang").collect()
    )
    if not rows:
        return []
    words = known.select("lang", F.explode(F.split(F.lower("text"), _BLANKS)).alias("word"))
    uses = [(F.count_if(F.col("lang") == r.lang) / r.n).alias(f"in_{i}") for i, r in enumerate(rows)]
    highest = F.greatest(*[F.col(f"in_{i}") for i in range(len(rows))], F.lit(0.0))
    listed = words.groupBy("word").agg(*uses).where((highest >= common) & F.col("word").rlike(r"^\p{L}+$")).collect()
    return [
        LanguageReference(
            r.lang,
            [n / max(sum(r.classes), 1.0) for n in r.classes],
            {w.word: w[f"in_{i}"] for w in listed},
        )
        for i, r in enumerate(rows)
    ]


def _distance(bins: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of a histogram to a reference.

    ``bins`` holds the ``share`` of every bin in use and its place ``at`` in
    ``reference``. A bin that only the reference uses adds half its share, so the
    sum starts with half of everything and takes back what the bins in use share.
    """

    def shared(total: Column, b: Column) -> Column:
        p, q = b["share"], F.get(reference, b["at"])
        ours = F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
        theirs = F.when((p > 0) & (q > 0), q * F.log2(q / (p + q))).otherwise(0.0)
        return total + (ours + theirs) / 2

    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(bins, F.lit(0.5), shared)))


def _add_distances(df: DataFrame, references: list[LanguageReference], compared: Column) -> DataFrame:
    """Adds ``word_distance`` and ``class_distance`` to the language whose words are nearest.

    Both are null without references and where ``compared`` is false.
    """
    if not references:
        nothing = F.lit(None).cast("double")
        return df.withColumns({"word_distance": nothing, "class_distance": nothing})
    listed = sorted(set().union(*(r.words for r in references)))

    def literal(values: list, kind: str = "double") -> Column:
        return F.array(*map(F.lit, values)).cast(f"array<{kind}>")

    languages = F.array(
        *[
            F.struct(
                literal([*(r.words.get(w, 0.0) for w in listed), max(0.0, 1 - sum(r.words.values()))]).alias("words"),
                literal(r.classes).alias("classes"),
            )
            for r in references
        ]
    )
    common = F.filter(F.split(F.lower("_text"), _BLANKS), lambda w: w.isin(listed))
    n = F.greatest("n_words", F.lit(1))
    chars = F.greatest(F.aggregate("_classes", F.lit(0.0), lambda a, b: a + b), F.lit(1.0))
    uses = F.transform(
        F.array_distinct("_common"),
        lambda w: F.struct(
            (F.array_position(literal(listed, "string"), w) - 1).cast("int").alias("at"),
            ((F.size("_common") - F.size(F.array_remove("_common", w))) / n).alias("share"),
        ),
    )
    others = F.struct(F.lit(len(listed)).alias("at"), ((n - F.size("_common")) / n).alias("share"))
    classes = F.transform("_classes", lambda c, i: F.struct(i.alias("at"), (c / F.col("_chars")).alias("share")))
    df = df.withColumns({"_common": F.when(compared, common), "_chars": F.when(compared, chars)})
    df = df.withColumns({"_uses": F.concat(uses, F.array(others)), "_kinds": classes})

    def nearest(own: Column) -> Column:
        return F.array_min(
            F.transform(
                languages,
                lambda r: F.struct(
                    _distance(own["_uses"], r["words"]).alias("word_distance"),
                    _distance(own["_kinds"], r["classes"]).alias("class_distance"),
                ),
            )
        )

    # an array of one histogram, as Spark would otherwise count the words again for every language
    found = F.transform(F.array(F.struct("_uses", "_kinds")), nearest)[0]
    df = df.withColumn("_nearest", F.when(compared, found))
    return df.withColumns({name: F.col("_nearest")[name] for name in ("word_distance", "class_distance")})


def judge_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Adds the measures, distances and verdict to every row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` describe the whole
    text; ``class_distance`` and ``word_distance`` are the distances to the
    language whose words are nearest, null for texts too short to compare.
    ``base_failed`` marks texts that are short or repeat themselves, and ``kept``
    those that pass both. A null text counts as empty.
    Columns of ``docs`` with these names are replaced.
    """
    docs, own = set_aside(docs)
    df = _add_repeated_words(_with_counts(docs, own.get(text_col, text_col)))
    lines = F.filter(F.split("_text", "\n", -1), lambda t: F.rlike(t, F.lit(r"[^\x20\x09-\x0D]")))
    symbols = 1 + list(CLASSES).index("symbols")
    df = _add_distances(df, references, F.col("n_words") >= rules.min_words_compared)
    df = df.withColumn("_lines", lines).withColumns(
        {
            "n_symbols": F.col("_classes")[symbols].cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "base_failed": (F.col("n_words") < rules.min_words)
            | (100 * F.col("n_repeat_words") > rules.most_repeated * F.col("n_words")),
        }
    )
    odd = (F.col("class_distance") > rules.class_distance) | (
        F.col("word_distance") > rules.word_distance
    )
    df = df.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False)))
    # a generator keeps filters on the outcome above the measuring, which they would repeat
    others = [c for c in docs.columns if c not in MEASURES]
    return put_back(df.select(*others, F.inline(F.array(F.struct(*MEASURES)))), own)
