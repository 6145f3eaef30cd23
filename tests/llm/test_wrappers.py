"""Test tree matching, and main text extraction on synthetic sites with known article text."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from popstrata.llm.jobs import main_texts
from popstrata.llm.tables import SCHEMAS
from popstrata.llm.tree_matching import TreeMatcher, LabelledTree
from popstrata.llm.wrappers import extract_main_text
from tests.building import frame, max_partition_rows
from tests.comparing import assert_same_rows
from tests.llm.texts import random_prose, with_clashing_columns, write_table

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "bare &amp; plain\n text": "bare & plain text",
    "<p>in<b>line</b> <i>a</i><br>b<p>&#x1F600;&nbsp;&lt;p&gt;": "inline a b 😀 <p>",
    '<title>t</title><script>"</p>"</script><style>p{}</style><!-- c --><p>x<svg/>y': "xy",
    "<nav>n</nav><header>h</header><p>a</p><aside>s</aside><form>f</form><footer>f": "a",
    '<p>a<span class="ad">b</span></p><div id="cookieNotice">c</div><p hidden>d': "a",
    "<div>x</div><article><header><h1>T</h1></header><p>a<div class=comments>c</div>": "T a",
    '<form><div class="has-sidebar"><h1>Title</h1><p>long text</div></form>': "Title long text",
    "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>See <a href=/>it</a>.": "See it.",
    "<main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main>e": "a b c d",
    "<div>" * 5_000 + "deep" + "</div>" * 4_000 + "end</b></table>": "deep end",
    "<article>" + "<h2>h</h2><p>p</p>" * 5_000: " ".join(["h p"] * 5_000),
    '<p>cut <a href="': "cut",
    '<P TITLE="a>b">1 < 2<![odd[ x ]]><?x y?><!--> &#' + "9" * 5_000: "1 < 2 \ufffd",
    "kept" + "<a <!--" * 100_000: "kept",
}


def extract_texts(spark, rows):
    pages = with_clashing_columns(frame(spark, rows, SCHEMAS["pages"])).repartition(4)
    return extract_main_text(pages)


def random_shape(rng, depth):
    children = (
        random_shape(rng, depth - 1) for _ in range(rng.randrange(4) if depth else 0)
    )
    return LabelledTree(rng.choice("ab"), tuple(children))


def best_matching(left, right):
    """Return the maximum matching size by trying every order-preserving pairing of children."""
    if left.label != right.label:
        return 0
    sizes = range(min(len(left.children), len(right.children)) + 1)
    return 1 + max(
        sum(map(best_matching, left_subset, right_subset))
        for size in sizes
        for left_subset in combinations(left.children, size)
        for right_subset in combinations(right.children, size)
    )


def test_matching_is_optimal_and_merge_preserves_both_trees():
    rng, matcher = Random(1), TreeMatcher()
    for _ in range(300):
        left, right = (random_shape(rng, 3)._replace(label="root") for _ in range(2))
        assert matcher.score(left, right) == best_matching(left, right)
        merged = matcher.merge(left, right)
        assert merged.size() == left.size() + right.size() - matcher.score(left, right)
        assert [matcher.score(merged, tree) for tree in (left, right)] == [
            left.size(),
            right.size(),
        ]


@pytest.mark.parametrize("url", [None, "no host", "https://site{}.example/"])
def test_single_page_uses_markup_heuristics(spark, url):
    rows = [
        (n, url and url.format(n), html) for n, html in enumerate(SINGLE_PAGE_CASES)
    ]
    assert_same_rows(
        extract_texts(spark, rows).drop("url"), enumerate(SINGLE_PAGE_CASES.values())
    )


def test_detects_template_without_semantic_markup(spark, at_any_size):
    rng, rows, expected = Random(2), [], []
    for n in range(120):
        title, paragraphs = random_prose(rng, 4), [
            random_prose(rng, 40) for _ in range(1 + n % 5)
        ]
        paragraphs += ["A line that a third of the articles quote."] * (n % 3 == 0)
        tag = "p" if n % 2 else "div"
        html = (
            "<div>Welcome to our site</div>"
            + "<div>Sale ends today</div>" * (n % 5 > 0)
            + f"<div><h1>{title}</h1><div>{''.join(f'<{tag}>{p}</{tag}>' for p in paragraphs)}"
            + f"<{tag}>Thanks for reading</{tag}></div></div>"
            + f"<div><p>{random_prose(rng, 6)}</p></div><div>Page {n}, all rights reserved</div>"
        )
        rows.append((n, f"https://{tag}.Example.org/{n}", html))
        expected.append((n, " ".join([title, *paragraphs])))
    assert_same_rows(extract_texts(spark, rows).drop("url"), expected)


def test_extracts_full_article_split_across_containers(spark, at_any_size):
    rng, rows, expected = Random(5), [], []
    for n in range(20):
        title = random_prose(rng, 4)
        lead = random_prose(rng, 25 if n else 5)
        heading = f"Part {n}"
        body = random_prose(rng, 20_000 if n == 7 else 300)
        ending = f"{random_prose(rng, 6)}."
        html = (
            f"<div>Welcome</div><h1>{title}</h1><div class=lead><p>{lead}</div>"
            f"<div class=story><p>{body}</div><div class=more><h2>{heading}</h2><p>{ending}</div>"
            f"<div>Page {n}</div>"
        )
        rows.append((n, "http://split.example/", html))
        expected.append((n, " ".join([title, lead, body, heading, ending])))
    assert_same_rows(extract_texts(spark, rows).drop("url"), expected)


def test_long_outlier_page_does_not_truncate_other_pages(spark):
    section_pairs = [(f"First verse {n}", f"Second verse {n}") for n in range(20)]
    section_pairs.append(("A long one", random_prose(Random(6), 20_000)))
    html = "<div><div class=one>{}</div><div class=two>{}</div></div>"
    rows = [
        (n, "http://long.example/", html.format(*pair))
        for n, pair in enumerate(section_pairs)
    ]
    assert_same_rows(
        extract_texts(spark, rows).drop("url"), enumerate(map(" ".join, section_pairs))
    )


def test_boilerplate_within_articles_is_detected_per_host(spark):
    rng = Random(3)
    articles = [random_prose(rng, 30) for _ in range(40)]
    notes = (
        ["Subscribe now"] * 21 + ["Other words"] * 2 + [f"Note {n}" for n in range(17)]
    )
    rows = [
        (
            n,
            f"http://host{n // 20}.example/{n}",
            f"<article><p>{article}<p>{notes[n]}</article>",
        )
        for n, article in enumerate(articles)
    ]
    expected = [
        (n, article if n < 20 else f"{article} {notes[n]}")
        for n, article in enumerate(articles)
    ]
    assert_same_rows(extract_texts(spark, rows).drop("url"), expected)


def test_exact_and_near_duplicates_are_not_treated_as_boilerplate(spark):
    article = random_prose(Random(4), 80)
    duplicates = [(None, "http://a.example/", f"<p>{article}</p>")] * 30
    near_duplicates = [
        (n, "http://b.example/", f"<article><p>{article}<p>{n}") for n in range(30)
    ]
    small_host_rows = [
        (n, "http://c.example/", f"<article><p>Shared<p>{n} {article}")
        for n in (40, 41)
    ]
    expected = [(None, article)] * 30 + [(n, f"{article} {n}") for n in range(30)]
    expected += [(n, f"Shared {n} {article}") for n in (40, 41)]
    assert_same_rows(
        extract_texts(spark, duplicates + near_duplicates + small_host_rows).drop(
            "url"
        ),
        expected,
    )


def test_hot_host_is_split_across_partitions(spark, as_if_large):
    rows = [
        (n, "http://hot.example/", f"<div>Menu</div><p>Story {n}</p>")
        for n in range(1_200)
    ]
    assert max_partition_rows(extract_texts(spark, rows)) < 1_000


def test_report_counts_code_points(spark, tmp_path):
    data_dir = write_table(
        spark, tmp_path, "pages", [(1, None, "<p>😀é"), (2, "u", None)]
    )
    assert_same_rows(
        main_texts(spark, data_dir), [(1, None, "😀é", 2), (2, "u", "", 0)]
    )
