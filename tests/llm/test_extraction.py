"""Tests for main text extraction. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

import html
import random
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow.parquet as pq
import pytest

from roompulse.llm import extraction, markup, queries, tables
from roompulse.llm.extraction import (
    extract_main_text,
    count_pages_covering,
    suffix_array,
)
from roompulse.llm.markup import read_blocks
from tests.builders import make_df
from tests.compare import assert_same_rows, physical_plan
from tests.llm.samples import (
    LONG_TEXT,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

SINGLE_PAGE_CASES = {
    "<p>a &amp; b&#33;<br>c\n\t d</p><p> </p><div>e<b>f</b></div>": "a & b! c d ef",
    "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text": "text",
    "<nav>n</nav><header>h</header><p>body<form>f</form><aside>s</aside><footer>f": "body",
    "<p class='cookie-notice'>c<p>body<div id=comments><article>reply</article></div>": "body",
    "<p>out</p><article><header><h1>Title</h1>by</header>in<div class=ad>ad</div>": "Title in",
    "<body class=has-sidebar><form><main>in <span class=ad>ad</span><p hidden>h</p></main>": "in",
    "<ul><li><a href=/>Home</a><li><a href=/b>About</a></ul>see <a href=/c>c</a>": "see c",
    "<![bogus[ x ]]>1 < 2 &#" + "9" * 5000 + ";": "1 < 2 �",
    "<div>" * 5000 + "deep": "deep",
}


def extract(spark, pages, **kwargs):
    df = make_df(spark, [(i, *page) for i, page in enumerate(pages)], PAGES_SCHEMA)
    return [row.text for row in sorted(extract_main_text(df, **kwargs).collect())]


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_suffix_order_and_page_counts_match_brute_force(depth):
    rng = np.random.default_rng(depth)
    tokens = rng.integers(2, size=300)
    page_ids = np.arange(300) // 30
    ngrams = [tuple(tokens[start : start + depth]) for start in range(300)]
    assert [ngrams[start] for start in suffix_array(tokens, depth)[0]] == sorted(ngrams)

    page_counts = [
        len({page_ids[j] for j in range(300) if ngrams[j] == ngram}) for ngram in ngrams
    ]
    expected = [max(page_counts[max(0, i - depth + 1) : i + 1]) for i in range(300)]
    assert count_pages_covering(tokens, page_ids, depth).tolist() == expected


def test_single_page_hosts_are_extracted_using_markup_only(spark):
    pages = [
        (f"https://host{i}.example/", page) for i, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert extract(spark, pages) == list(SINGLE_PAGE_CASES.values())


def test_read_blocks_handles_malformed_html():
    rng = random.Random(1)
    fragments = re.findall(r"\w+|\W", "".join(list(SINGLE_PAGE_CASES)[:7])) + [
        "<![",
        "<?",
        "&#x",
        "\x00",
    ]
    for _ in range(2000):
        assert all(
            block.text for block in read_blocks("".join(rng.choices(fragments, k=60)))
        )


@pytest.mark.parametrize("part_bytes", [10**7, 200_000])
def test_removes_repeated_boilerplate_without_markup_hints(spark, part_bytes):
    rng = random.Random(2)
    menu, legal, teaser = (random_text(rng, 30) for _ in range(3))
    bodies = [random_text(rng, rng.randint(3, 60)) for _ in range(80)]
    bodies += bodies[:3]
    template = "<div>{}</div><div>Hello</div><div>{}</div><div>{}</div><div>{} {}</div>"
    sources = [
        template.format(menu, b, teaser * (len(b) % 2), legal, len(b)) for b in bodies
    ]
    pages = [(f"http://A.example:80/{i}", source) for i, source in enumerate(sources)]
    other_host_page = ("http://b.example", f"<div>{legal}</div>")
    assert extract(spark, [*pages, other_host_page], part_bytes=part_bytes) == [
        *bodies,
        legal,
    ]


@pytest.mark.parametrize("part_bytes", [10**7, 30_000])
def test_repeats_are_counted_per_host_regardless_of_partitioning(spark, part_bytes):
    rng = random.Random(4)
    common, rare, boilerplate, quote = (random_text(rng, 20) for _ in range(4))
    bodies = [random_text(rng, 50) for _ in range(100)]
    extras = [common] * 6 + [rare] * 2 + [""] * 92
    pages = [
        ("//a.example", f"<div>{b}</div><div>{e}</div>") for b, e in zip(bodies, extras)
    ]
    # Neither duplicate pages nor the same text on another host should count as repeats.
    pages += [pages[0]] * 5
    articles = [[body, *[quote] * (i < 15)] for i, body in enumerate(bodies[:20])]
    pages += [
        ("//b.example", f"<article>{'<p>'.join([*a, boilerplate])}</article>")
        for a in articles
    ]
    expected = [*bodies, *[bodies[0]] * 5, *map(" ".join, articles)]
    actual = extract(spark, pages, part_bytes=part_bytes)
    mismatches = sum(
        text != expected_text
        for text, expected_text in zip(actual, expected, strict=True)
    )
    assert mismatches == 0


def test_removes_article_boilerplate_but_keeps_reprinted_text(spark):
    rng = random.Random(3)
    boilerplate = random_text(rng, 12)
    quote = random_text(rng, 20)
    story = random_text(rng, 80)
    bodies = [[random_text(rng, 40), *[quote] * (i < 6)] for i in range(12)]
    reprints = [replace_random_words(rng, story, 1) for _ in range(8)]
    pages = [
        ("//a.example", f"<article><p>{'<p>'.join(body)}<p>{boilerplate}</article>")
        for body in bodies
    ]
    pages += [("//b.example", f"<article>{text}</article>") for text in reprints]
    assert extract(spark, pages) == [*map(" ".join, bodies), *reprints]


def test_query_returns_article_text_for_each_page(spark, corpus):
    def get_article(page_html):
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(f"{corpus}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], get_article(p["html"]), len(get_article(p["html"])))
        for p in pages
    ]
    assert_same_rows(queries.page_texts(spark, corpus), expected)


def test_returns_text_for_every_edge_case_row(spark):
    rows = [
        (1, None, None),
        (None, "", ""),
        (2, "::", "<p>x"),
        (2, "::", "<p>x"),
        (3, "//a", LONG_TEXT),
    ]
    expected_texts = ["", "", "x", "x", LONG_TEXT.replace("\n", " ")]
    actual = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    )
    assert_same_rows(
        actual, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract(spark, []) == []


def test_counts_that_cannot_affect_output_are_not_stored(spark, monkeypatch):
    rng, row_counts = random.Random(5), []
    boilerplate = random_text(rng, 12)
    unique_text = random_text(rng, 20)
    bodies = [random_text(rng, 200) for _ in range(60)]
    pages = [
        ("//a.example", f"<article><p>{body}<p>{boilerplate}</article>")
        for body in bodies
    ]
    pages.append(("//a.example", f"<div>{unique_text}</div><div>{bodies[0]}</div>"))

    def store_spy(df):
        stored = tables.store(df, size="count(*)")
        row_counts.append(stored.figures["size"])
        return stored

    monkeypatch.setattr(extraction, "store", store_spy)
    assert extract(spark, pages, part_bytes=200_000) == [*bodies, unique_text]
    assert max(row_counts) < 1000


def templated_pages():
    """Return same-host pages with a shared footer (some duplicated) and their expected texts."""
    rng = random.Random(6)
    boilerplate, bodies = random_text(rng, 12), [
        random_text(rng, 50) for _ in range(60)
    ]
    bodies += bodies[:5]
    return [
        ("//a.example", f"<article><p>{body}<p>{boilerplate}</article>")
        for body in bodies
    ], bodies


def test_parsed_pages_are_shuffled_only_once(spark, monkeypatch):
    (pages, bodies), plans = templated_pages(), []

    def store_spy(df):
        plans.append(physical_plan(df))
        return tables.store(df)

    monkeypatch.setattr(extraction, "store", store_spy)
    actual = extract_main_text(
        make_df(spark, [(i, *page) for i, page in enumerate(pages)], PAGES_SCHEMA),
        part_bytes=50_000,
    )
    plans.append(physical_plan(actual))
    assert (
        len(
            re.findall(r"hashpartitioning\(part#.*REPARTITION_BY_NUM", "\n".join(plans))
        )
        == 1
    )
    assert not re.search("SortMergeJoin|ShuffledHashJoin|Groups", plans[-1])
    assert [row.text for row in sorted(actual.collect())] == bodies


def test_output_is_unchanged_with_multiple_passes_and_no_broadcast(spark, monkeypatch):
    pages, bodies = templated_pages()
    monkeypatch.setattr(extraction, "_PASS_BYTES", 1)
    monkeypatch.setattr(extraction, "_BROADCAST_ENTRIES", 0)
    assert extract(spark, pages, part_bytes=50_000) == bodies


@pytest.mark.parametrize("vocabulary", [2**12, 2**20, 2**40])
def test_only_tied_suffixes_are_sorted_again(monkeypatch, vocabulary):
    tokens = np.random.default_rng(7).integers(vocabulary, size=900)
    sort_sizes = []
    argsort = np.argsort
    tokens[400:430], tokens[-6:] = tokens[:30], tokens[:6]

    def argsort_spy(keys):
        sort_sizes.append(len(keys))
        return argsort(keys)

    monkeypatch.setattr(np, "argsort", argsort_spy)
    starts, matches_previous = suffix_array(tokens, 8)
    ngrams = sorted(tuple(tokens[start : start + 8]) for start in range(len(tokens)))
    assert [tuple(tokens[start : start + 8]) for start in starts] == ngrams
    assert matches_previous.tolist() == [
        a == b for a, b in zip(ngrams, [None, *ngrams])
    ]
    assert sum(sort_sizes) < 1.5 * len(tokens)


def test_plain_tags_use_fast_path_and_match_fallback_parser(monkeypatch):
    rng = random.Random(8)
    fragments = re.findall(r"<[^<>]*>|[^<]+", "".join(list(SINGLE_PAGE_CASES)[:7]))
    fragments += [
        '<div class="ad">',
        '<p id="" hidden="">',
        '<a href="/?a&amp;b">',
        "<P>",
        "<",
        '"',
    ]
    pages = ["".join(rng.choices(fragments, k=40)) for _ in range(1000)]
    with monkeypatch.context() as patch:
        for name in ("_PLAIN_START", "_PLAIN_END"):
            patch.setattr(markup, name, re.compile("(?!)"))
        expected = list(map(read_blocks, pages))
    assert list(map(read_blocks, pages)) == expected

    monkeypatch.delattr(HTMLParser, "parse_starttag")
    monkeypatch.delattr(HTMLParser, "parse_endtag")
    blocks = read_blocks(
        '<div class="ad">buy</div><p>see\xa0<a href="/c" id="d">this</a> </p>'
    )
    assert [block.text for block in blocks] == ["buy", "see this"]
