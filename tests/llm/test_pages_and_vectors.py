"""Page text, URL rules and near vectors."""

from __future__ import annotations

import numpy as np
import pytest

from basketry.llm import components, main_text, near_vectors, quality, url_rules

RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.com", "/de", "block")]


def test_url_verdicts(spark):
    expected = {  # addresses made up for the test
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://A.NET/en/x?y": ("a.net", "/en/x", "a.net/en/", "allow"),
        "http://w.a.net/EN/": ("w.a.net", "/EN/", "net/", "block"),
        "http://aa.net": ("aa.net", "", None, "allow"),
        "x://b.com/deal#/": ("b.com", "/deal", "b.com/de", "block"),
        "x://bb.com/de": ("bb.com", "/de", None, "allow"),
        "x://net?u=y://a.net/en/": ("net", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*expected, *expected]], "url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(expected)
    assert all((r.host, r.path, r.rule, r.verdict) == expected[r.url] for r in rows)
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_main_text_of_pages_from_one_template(spark):
    def page(body):
        return (
            "<html><head><title>t</title></head><body><ul class='menu'><li>Home</ul>"
            f"<div id=content>{body}<div class='comments'><p>first!</p></div></div>"
            "<script>x = '</p>'</script><footer>&copy;</footer></body></html>"
        )

    bodies = {
        "<h1>A &amp; B</h1><p>one <i>two</i>\n three<p>four": "A & B\none two three\nfour",
        "<p>x < y</p><form><p>mail</p></form>": "x < y",
        "": "",
    }
    rows = [("http://h.org/1", page(b), t) for b, t in bodies.items()] * 2
    rows += [(None, None, ""), ("http://h.org/2", "", ""), ("u", "plain", "plain"), ("u", "<p>cut <b", "cut")]
    pages = spark.createDataFrame(rows, "url string, html string, expected string")
    found = main_text.extract_main_text(pages).collect()
    assert len(found) == len(rows)
    assert all(r.main_text == r.expected for r in found), found


def test_texts_of_the_template_are_left_out(spark):
    def page(i):
        return (
            f"<body><div><p>All rights reserved</p></div><div><h2>Title {i}</h2><p>Text number {i} of this host, long enough"
            "</p></div><div>Terms of use</div></body>"
        )

    rows = [(f"http://t.org/{i}", page(i), f"Title {i}\nText number {i} of this host, long enough") for i in range(5)]
    # copies of one article: nothing tells its text from the template
    rows += [(f"http://c.org/{i}", "<body><p>one</p><p>two</p></body>", "one\ntwo") for i in range(5)]
    pages = spark.createDataFrame(rows, "url string, html string, expected string")
    assert all(r.main_text == r.expected for r in main_text.extract_main_text(pages).collect())


def test_text_that_all_articles_of_a_host_share_stays(spark):
    menu = "<div><ul><li>Home</li><li>About us</li></ul></div>"  # nothing names it as a menu
    odd = (
        "<p>A <span class='search-hit'>spark</span> for <math><mi>x</mi><mo>=</mo><mn>2</mn></math> is<script>1</script> lit.</p>"
    )
    shells = ["<body>{}<article>{}</article></body>", "<head><title>t</title><body>{}<div>{}</div></body>"]
    rows = [
        (
            f"http://r{k}.org/{i}",
            shell.format(menu, f"<h1>Soup {i}</h1>{odd}<p>Serve warm.</p>"),
            f"Soup {i}\nA spark for x=2 is lit.\nServe warm.",
        )
        for k, shell in enumerate(shells)
        for i in range(5)
    ]
    pages = spark.createDataFrame(rows, "url string, html string, expected string")
    found = main_text.extract_main_text(pages).collect()
    assert [r.main_text for r in found] == [r.expected for r in found]
    # without the rest of its host nothing tells the menu from the text
    alone = main_text.extract_main_text(pages.where("url = 'http://r1.org/1'")).first()
    assert alone.main_text == f"Home\nAbout us\n{alone.expected}"


def test_fixed_containers_match_a_plain_comparison(spark):
    rng = np.random.default_rng(5)
    texts = ["same", "other", "third"]  # few, so that some containers never change by chance
    rows = []
    for i in range(12):
        parts = [f"<div><p>{texts[rng.integers(0, 1 + k % 3)]}</p><p>end</p></div>" for k in range(7)]
        rows.append((f"http://f.org/{i}", "<body>" + "".join(parts[: 7 - i % 5]) + f"<p>{i}</p></body>"))
    pages = spark.createDataFrame(rows, "url string, html string")
    below: dict[str, list[list[str]]] = {}
    for _, html in rows:
        blocks = list(main_text.text_blocks(html))
        for place in {at for _, at, b in blocks if b is None and "div" in at}:
            below.setdefault(place, []).append([b for _, at, b in blocks if b and at.startswith(place)])
    expected = sorted(p for p, seen in below.items() if len(seen) >= 6 and all(t == seen[0] for t in seen))
    assert 2 <= len(expected) < len(below)
    assert main_text.deduce_slots(pages).first().fixed == expected


def test_names_do_not_hide_the_article(spark):
    article = "<h1 class='entry-header'>Title {0}</h1><p>Text {0} is the article</p>"
    shells = [
        "<body class='no-sidebar'>{}<div class='ad'>Buy {{0}}</div></body>",
        "<body><article class='post comments-open'>{}<div class='ad'>Buy {{0}}</div></article></body>",
        "<body><div class='post share-enabled'>{}</div><div class='ad'>Buy {{0}}</div></body>",
    ]
    rows = [
        (f"http://h{k}.org/{i}", shell.format(article).format(i), f"Title {i}\nText {i} is the article")
        for k, shell in enumerate(shells)
        for i in range(4)
    ]
    pages = spark.createDataFrame(rows, "url string, html string, expected string")
    assert all(r.main_text == r.expected for r in main_text.extract_main_text(pages).collect())


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(20, 60)] + [(7, 3), (9, 9)]
    edges = spark.createDataFrame(path + star, "a long, b long")
    found = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, 7, *range(20, 60)]}
    assert components.connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("block", [40, 1024])
def test_near_vectors_match_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 64))
    near = centres[rng.integers(0, 60, 400)] + rng.normal(scale=0.25, size=(400, 64))
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(near)]
    same = near[0].tolist()
    odd = [same, same, None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, same, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_vectors.link_near_vectors(vectors, block=block).collect()}
    assert len(found) == len(rows)
    sound = {i: (lab, np.array(v)) for i, v, lab in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _, _ in rows}
    for i, (a, v) in sound.items():
        for j, (b, w) in sound.items():
            if i != j and a == b and a is not None and len(v) == len(w):
                if v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                    links[i].add(j)
    total, got = sum(map(len, links.values())), sum(r.n_links for r in found.values())
    assert total >= got >= 0.97 * total
    assert all(found[i].n_links <= len(links[i]) for i in links)
    assert all(found[i].component_id == i for i in (1002, 1003, 1004, 1005, 1006, 2000))
    assert found[1008].component_id == 1007


def test_near_vectors_without_or_with_repeated_ids(spark):
    a, b, c, d = np.eye(4).tolist()
    rows = [(None, a), (None, a), (5, a), (None, b), (None, b), (7, c), (7, c), (8, d), (None, None)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, label int")
    found = [tuple(r) for r in near_vectors.link_near_vectors(vectors).collect()]
    expected = [(None, 2, 5)] * 2 + [(5, 2, 5)] + [(None, 1, None)] * 2 + [(7, 1, 7)] * 2 + [(8, 0, 8), (None, 0, None)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert near_vectors.link_near_vectors(vectors.limit(0)).count() == 0


def test_own_columns_survive_clashing_names(spark):
    names = ["_url", "_best", "_host", "_slot", "_text", "_words", "own_url"]
    rows = spark.createDataFrame([("http://a.net/x", "<p>text", *names)], ["url", "html", *names])
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for found in (
        url_rules.judge_urls(rows, rules),
        main_text.extract_main_text(rows),
        quality.judge_quality(rows, [], text_col="html"),
    ):
        row = found.first()
        assert [row[n] for n in names] == names
        assert [c for c in found.columns if c.startswith("_")] == [n for n in names if n.startswith("_")]


def test_links_in_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(16_000, 32))
    vectors[:8000] = vectors[0] + rng.normal(scale=0.1, size=(8000, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pivots = near_vectors.spread_pivots(unit[::5], 64, 0.73, 8)
    assert len(pivots) == 64 and (np.triu(pivots @ pivots.T, 1) < 0.73).all()
    rows = spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int"
    )
    found = {r.vec_id: r for r in near_vectors.link_near_vectors(rows).collect()}
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert sum(r.n_links for r in found.values()) >= 0.97 * links.sum()
    assert {found[i].component_id for i in range(8000)} == {0}
