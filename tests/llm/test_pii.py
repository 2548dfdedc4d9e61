"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic or published examples."""

import hashlib
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_rows
from tests.support.compare import collect_sorted_rows
from wirekind.llm import pii, queries

CARD_NUMBER = "4111 1111 1111 1111"


def luhn_sum(digits: str) -> int:
    return sum(
        int(digit) if n % 2 == 0 else int("0246813579"[int(digit)])
        for n, digit in enumerate(digits[::-1])
    )


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 13 <= len(digits) <= 19
            and luhn_sum(digits) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def detect_pii(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end]) for span in pii.find_pii_spans(text)
    ]


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ (0é🙂٣",
                "x.y",
                "25",
                "256",
                "1.2",
                "+49 30",
                "5550123",
                CARD_NUMBER,
            ]
        ),
        max_size=16,
    )
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span[:3]
        for span in pii.find_pii_spans(text)
        if span.kind in ("email", "ip", "card", "phone")
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 SOON",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay GB83 WEST 1234 5698 7654 32 SOON", []),
        ("4111111111111111 4111111111111112", [("embedded_card", "4111111111111111")]),
        ("order 4111111111111111 4111111111111112", []),
        (f"order {CARD_NUMBER}", [("card", CARD_NUMBER)]),
        ("SSN: 078-05-1120", [("ssn", "078-05-1120")]),
        ("see 078-05-1120", []),
        ("SSN: 666-05-1120", []),
        ("routing 011000015", [("routing_number", "011000015")]),
        ("routing 011000016", []),
        ("call (202) 555-0123", [("local_phone", "(202) 555-0123")]),
        ("lot (202) 555-0123", []),
        ("call +1 (202) 555-0123", [("phone", "+1 (202) 555-0123")]),
        (
            "+1 (202) 555-0123 192.0.2.200",
            [("ip", "192.0.2.200"), ("embedded_phone", "+1 (202) 555-0123")],
        ),
        (
            "from 2001:db8::8a2e:7334 at 12:30:45, std::vector",
            [("ipv6", "2001:db8::8a2e:7334")],
        ),
    ],
)
def test_detection_validates_checksums_and_context(text, expected):
    assert detect_pii(text) == expected


def test_context_adjusts_base_span_score_without_dropping_span():
    scores = [
        pii.find_pii_spans(f"{context} 192.0.2.1")[0].score
        for context in ("version", "near", "client IP")
    ]
    assert scores == [0.3, 0.6, 0.9]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a@", "+1 ", "A1", "a:"])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    pii.find_pii_spans(unit * 200_000 + " @")
    assert time.process_time() - start_time < 10


def test_redaction_masks_overlapping_spans_and_preserves_other_rows_and_columns(spark):
    pii_rows = [(1, f"🙂 {CARD_NUMBER}, 192.0.2.1@example.org and ann@example.com.")]
    redacted_df = pii.redact_pii(documents(spark, edge_case_rows() + pii_rows))
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        documents(spark, [*edge_case_rows(), (1, "🙂 <CARD>, <EMAIL> and <EMAIL>.")])
    )


def test_spans_use_code_point_offsets_and_overwrite_existing_column(spark):
    docs_df = documents(
        spark, [*edge_case_rows(), (1, "🙂é ann@example.com")]
    ).selectExpr("*", "1 AS spans")
    spans_df = pii.with_pii_spans(docs_df)
    assert (spans_df.columns, spans_df.where("size(spans) = 0").count()) == (
        docs_df.columns,
        len(edge_case_rows()),
    )
    assert collect_sorted_rows(spans_df, "doc_id", "inline(spans)") == [
        (1, "email", 3, 18, 0.9)
    ]
    assert pii.with_pii_spans(documents(spark, [])).isEmpty()


def test_query_matches_reference_spans(spark, tables):
    expected = []
    for row in pq.read_table(f"{tables}/documents.parquet").to_pylist():
        spans = reference_spans(row["text"])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(
        queries.personal_data(spark, tables).drop("spans")
    ) == sorted(expected)
