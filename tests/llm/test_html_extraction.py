"""Tests main-text extraction on synthetic pages, with and without semantic markup."""

import html
import random
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.llm import jobs
from tallycast.llm.html_blocks import page_blocks
from tallycast.llm.html_extraction import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_main_text,
    label_blocks,
)
from tests.compare import rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    table,
    add_colliding_columns,
    words,
)

PAGES_SCHEMA = {"page_id": pa.int64(), "html": pa.string()}


def make_sentence(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    tokens = words(seed, n_words)
    tokens[1::3] = rng.choices(["the", "of", "und", "les"], k=len(tokens[1::3]))
    return " ".join(tokens).capitalize() + "."


def make_links(seed: int) -> str:
    return "".join(f"<li><a href='/{word}'>{word}</a>" for word in words(seed, 5))


LONG, OTHER = make_sentence(1), make_sentence(2)


def run_extraction(spark, pages: list[str | None]) -> list[str]:
    rows = rows_of(
        extract_main_text(table(spark, PAGES_SCHEMA, enumerate(pages))),
        "page_id",
        "text",
    )
    return [text for _, text in rows]


# The same page sections marked up with semantic elements, with class names, and with no hints.
LAYOUTS = (
    "<header><h1>Site</h1><p>{other}</p></header><nav><ul>{links}</ul></nav><div>{other}</div>"
    "<main><p>{other}</p><article><header><h1>{title}</h1><p>By Jo</p></header>{start}"
    "<aside>{other}</aside>{end}<footer>{other}</footer></article><section id=comments>"
    "<article>{other}</article></section></main><form><p>{other}</p><button>Go</button></form>",
    "<body class='has-sidebar nav-open'><div id=topMenu><ul>{links}</ul></div>"
    "<div class='cookie_bar'>{other}</div><div class='post tag-social'><h1>{title}</h1>{start}"
    "<div class=ad>{other}</div>{end}</div><div class=sidebar><p>{other}</p></div>"
    "<div><h3>3 replies</h3><div class=comment-body>{other}</div></div><div id=footer>{other}",
    "<div>Site</div><div><ul>{links}</ul></div><div><h1>{title}</h1>{start}"
    "<div><a href=/buy>Buy it now</a></div>{end}</div><div><h4>More</h4><ul>{links}</ul></div>"
    "<div>Our address</div><div>&copy; Site</div>",
    "<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{start}{end}<tr><td>Last changed</table>",
)


def test_extracts_full_article_without_boilerplate_in_every_layout(spark):
    rng, pages, expected = random.Random(0), [], []
    for seed in range(200):
        word_counts = [60, *rng.choices([1, 4, 15, 60], k=rng.randrange(6))]
        rng.shuffle(word_counts)
        blocks = [
            make_sentence(seed * 10 + n, n_words)
            for n, n_words in enumerate(word_counts)
        ]
        html_blocks = [
            rng.choice(["<p>{}</p>", "<p>{}", "<p><b>{}<br>"]).format(x) for x in blocks
        ]
        split_idx = rng.randint(1, len(blocks))
        title = make_sentence(-seed, 4)
        parts = {
            "start": "".join(html_blocks[:split_idx]),
            "end": "".join(html_blocks[split_idx:]),
            "title": title,
        }
        pages.append(
            LAYOUTS[seed % 4].format(other=OTHER, links=make_links(seed), **parts)
        )
        expected.append("\n".join([title, *blocks]))
    assert run_extraction(spark, pages) == expected


def test_second_pass_uses_nearest_good_or_bad_neighbours(spark):
    html_by_label = {
        GOOD: f"<p>{LONG}</p>",
        NEAR_GOOD: f"<div>{make_sentence(3, 20)}</div>",
        SHORT: "<div>Brief</div>",
        BAD: "<div><a href=/>Home</a></div>",
    }
    rng = random.Random(1)
    page_labels = [
        rng.sample([GOOD, *rng.choices([*html_by_label], k=n)], n + 1)
        for n in [*range(9)] * 30
    ]

    def is_kept(labels: list[str], idx: int) -> bool:
        sides = (reversed(labels[: idx + 1]), labels[idx:])
        nearest_labels = [
            next((x for x in side if x in (GOOD, BAD)), BAD) for side in sides
        ]
        return nearest_labels.count(GOOD) >= (1 if labels[idx] == NEAR_GOOD else 2)

    pages_df = table(
        spark,
        PAGES_SCHEMA,
        enumerate("".join(map(html_by_label.get, labels)) for labels in page_labels),
    )
    labelled_df = pages_df.select(
        "page_id", label_blocks(F.col("html")).alias("blocks")
    )
    assert rows_of(labelled_df, "page_id", "blocks.label", "blocks.kept") == [
        (page_id, labels, [is_kept(labels, idx) for idx in range(len(labels))])
        for page_id, labels in enumerate(page_labels)
    ]


def test_label_thresholds_are_inclusive(spark):
    def make_block(length: int, n_words: int, link_chars: int = 0) -> str:
        text = "the" + " x" * (n_words - 1)
        return f"<p>{text:x<{length - link_chars}}<a href=/>{'x' * link_chars}</a></p>"

    expected_labels = {
        make_block(200, 5, link_chars=60): GOOD,
        make_block(200, 5, link_chars=61): NEAR_GOOD,
        make_block(199, 5): NEAR_GOOD,
        make_block(200, 6): NEAR_GOOD,
        make_block(70, 10, link_chars=35): NEAR_GOOD,
        make_block(70, 10, link_chars=36): BAD,
        make_block(70, 11): BAD,
        make_block(69, 5): SHORT,
    }
    page_df = table(spark, PAGES_SCHEMA, [(1, "".join(expected_labels))])
    assert page_df.select(label_blocks(F.col("html"))["label"]).first()[0] == [
        *expected_labels.values()
    ]


def test_html_parsing_matches_browser_behaviour(spark):
    cases = {
        "<P title='a>b'>A&amp;B &lt;p&gt; &#x1F600;&eacute;&nosuch;": "A&B <p> 😀é&nosuch;",
        "<p> one\n\t<i>tw</i>o&nbsp;<br>three <br> <br/>1 < 2 </b></p>": "one two three\n1 < 2",
        "<title>T</title><script>a='<p>x</p>'</SCRIPT ><p>Text<!-- <p>y --><style>p{}": "Text",
        f"<article><p>Seen<span hidden>x</span><p style='display: none'>{LONG}</article>": "Seen",
        f"<article><h2 id=related>Related</h2><p><a name=x>{LONG}<div": f"Related\n{LONG}",
        f"<form><div><p>{LONG}</p></div></form>": LONG,
        f"<div class=ad>Never closed<article><p>{LONG}": LONG,
        f"<p>{LONG}<p>&#{'9' * 5000};": f"{LONG}\n�",
        "<div><p>没有空格的文章。<p>第二段。</div><footer>页脚</footer>": "没有空格的文章。\n第二段。",
        f"<nav>{LONG}</nav><form><p>Name</p></form><ul>{make_links(1)}</ul>": "",
        "no markup at all": "no markup at all",
    }
    assert dict(zip(cases, run_extraction(spark, list(cases)))) == cases


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"& x", "<p", "</p>", "<a href>", "<li>", "<!--", "<br>"]
        )
    )
)
def test_malformed_html_yields_trimmed_blocks_within_their_scopes(fragments):
    for idx, block in enumerate(page_blocks("".join(fragments))):
        assert block["text"] == " ".join(block["text"].split()) != ""
        assert block["scope_start"] <= idx < block["scope_end"]


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b></i>", "<a ", "<!--", '<a b="', "<script>", "<"]
)
def test_pathological_html_parses_in_linear_time(piece):
    start = time.process_time()
    page_blocks(piece * 100_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_rows_and_empty_input(spark, plan_of):
    large_page = f"<article><p>{LONG}" + "<p>Brief" * 50_000
    rows = [(None, None), (1, ""), (2, "<p>Twice"), (2, "<p>Twice"), (3, large_page)]
    pages_df = add_colliding_columns(
        table(spark, PAGES_SCHEMA, rows), "text", "n_chars", "blocks"
    )
    actual = extract_main_text(pages_df).collect()
    expected_texts = ["", "", "Twice", "Twice", LONG + "\nBrief" * 50_000]
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected_texts
    ]
    assert_colliding_columns_preserved(actual)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
    plan = plan_of(extract_main_text(pages_df))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_extraction_job_returns_article_element_text(spark, corpus_dir):
    def get_article_text(page: str) -> str:
        fragments = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        return "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in fragments))
        )

    pages = rows_of(
        jobs.read_table(spark, corpus_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert rows_of(jobs.extract_page_texts(spark, corpus_dir)) == expected
