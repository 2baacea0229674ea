"""Test detection and masking of plain and obfuscated PII. All identifiers are synthetic."""

import hashlib
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import jobs
from tallycast.llm.pii import (
    PII_KINDS,
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from tests.compare import rows_of
from tests.llm.corpus import assert_colliding_columns_preserved, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+-( 01é😀７İ",
    "a@b.c",
    "1.2.",
    ".256",
    "0255",
    "4111 1111 ",
    "1111",
    "+49 30",
]
TEXT_FRAGMENTS += [
    " at ",
    " dot ",
    "[at]",
    "(.)",
    " one ",
    "two",
    "com",
    "\u200b",
    "ﬁ",
    "plus ",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn_digits = "".join(
                str(int(x) * (1 + i % 2)) for i, x in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 12 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_plain_spans_match_reference(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span[3]] == reference_pii_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo [at] example (dot) org"),
        ("email", "jo AT mail DOT example DOT com"),
        ("email", "jo dot doe at example dot org"),
        ("email", "jo.77 at example.org"),
        ("email", "jo @ example.org"),
        ("email", "jo at example dot ru"),
        ("email", "jo arobase exemple point be"),
        ("email", "jo arroba example punto es"),
        ("email", "јо＠ехаm\u200bple．org"),
        ("email", "ﬁo@example[.]org"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "１９２．０．２．١"),
        ("card", "four one one one 1111 1111 111 one"),
        ("card", "4111–1111–1111–1111"),
        ("phone", "plus one (two zero two) five five five-zero one zero zero"),
        ("phone", "two zero two five five five zero one zero zero"),
        ("phone", "+vier neun drei null 555 0100"),
    ],
)
def test_obfuscated_pii_spans_use_original_offsets(kind, disguised):
    prefix = "İ😀 ﬁ\u200b one two; see [dot] (at) ; "
    spans = find_spans(f"{prefix}{disguised}, thanks")
    assert spans == [(kind, len(prefix), len(prefix) + len(disguised), True)]


@pytest.mark.parametrize(
    "prose",
    [
        "look at example.org",
        "one or two at the dot",
        "we met at noon. Com on",
        "un point de vue",
        "he stayed at the point de vue",
        "she paused at one point in time",
        "the talk at example dot com",
        "stare at the dot on the wall",
    ],
)
def test_no_false_positives_in_prose(prose):
    assert find_spans(prose) == []


def test_obfuscated_email_precision_and_recall_reach_90_percent():
    separators = [
        (" at ", " dot "),
        (" [at] ", "(dot)"),
        (" AT ", " Punkt "),
        ("＠", "．"),
    ]
    domains = [
        "example.com",
        "mail.example.nl",
        "example.co.uk",
        "example.jp",
        "example.xyz",
    ]
    templates = [
        "Write to {} today.",
        "Kontakt: {}",
        "{}, or call",
        "Send it to me, {}, at noon.",
    ]
    positives = [
        (template, name.replace(".", dot) + at + domain.replace(".", dot))
        for template, name, domain in itertools.product(
            templates, ["jo", "jo.doe", "k77"], domains
        )
        for at, dot in separators
    ]
    prefixes = [
        "Find us",
        "See the talk",
        "It is available",
        "Read more",
        "Order tickets",
    ]
    negatives = [
        f"{prefix} at {domain.replace('.', ' dot ')}"
        for prefix in prefixes
        for domain in domains
    ]

    n_detected = sum(len(find_spans(text)) for text in negatives)
    n_true_positives = 0
    for template, address in positives:
        text = template.format(address)
        detected = [text[start:end] for _, start, end, _ in find_spans(text)]
        n_detected = n_detected + len(detected)
        n_true_positives = n_true_positives + (address in detected)
    assert n_true_positives >= 0.9 * max(len(positives), n_detected)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "+1(", "a at b dot ", "one ", "@a", "[", "plus  "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = unit * 100_000 + "; jo@example.org"
    assert find_spans(text)[-1] == ("email", len(text) - 14, len(text), False)


def test_detection_and_masking_handle_edge_cases(spark):
    texts = [None, "", *["é jo(at)example.org or 192.0.2.1@example.org!"] * 2]
    docs_df = documents(spark, ((None, text, None, None) for text in texts), "pii")
    rows = mask_personal_data(find_personal_data(docs_df)).collect()
    assert [row.text for row in rows] == [None, "", *["é <EMAIL> or <EMAIL>!"] * 2]
    assert [len(row.pii) for row in rows] == [0, 0, 3, 3]
    assert_colliding_columns_preserved(rows)
    assert mask_personal_data(find_personal_data(documents(spark, []))).isEmpty()


def test_job_reports_counts_and_digests_of_plain_spans(spark, corpus_dir):
    expected = []
    for doc_id, text in rows_of(
        jobs.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        spans = reference_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((doc_id, *counts, digest, serialized, bool(spans)))
    assert rows_of(jobs.report_personal_data(spark, corpus_dir)) == expected
