"""Tests for detecting license names and notices in hand-written texts."""

import pytest

from macrotide.llm.license_templates import NOTICES
from macrotide.llm.licenses import scan_licenses
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, invented_words

NOTICES_BY_LABEL = {label: text for label, _, text in NOTICES}


def collect_license_spans(spark, texts, templates_df=None):
    result = scan_licenses(make_documents_df(spark, texts), templates_df)
    return [
        [(span.label, span.start, span.end, round(span.score, 2)) for span in spans]
        for _, spans in collect_sorted_rows(result, "doc_id", "spans")
    ]


@pytest.mark.parametrize("large", [False, True])
def test_matches_edited_notices_and_ignores_fragments(spark, request, large):
    if large:
        request.getfixturevalue("everything_is_large")
    bsd = NOTICES_BY_LABEL["bsd"]
    cases = [
        (f"Two words. {bsd}", [("bsd", 2, 23, 1.0)]),
        (
            bsd.replace("modification,", "modification of any kind,"),
            [("bsd", 0, 24, 0.88)],
        ),
        (bsd.replace("with or without modification, ", ""), [("bsd", 0, 17, 0.81)]),
        (f"{bsd} {bsd}", [("bsd", 0, 21, 1.0), ("bsd", 21, 42, 1.0)]),
        (bsd[:60], []),
        (bsd.replace("without", " ".join(invented_words(0, 30))), []),
        (NOTICES_BY_LABEL["lgpl"], [("lgpl", 0, 28, 1.0), ("lgpl", 16, 21, 1.0)]),
        ("CC BY-NC", [("cc-by", 0, 2, 1.0), ("cc-by-nc", 0, 3, 1.0)]),
        ("gnu general public and general public license", []),
        ("word " * 100_000 + "MIT license", [("mit", 100_000, 100_002, 1.0)]),
    ]
    texts, expected = zip(*cases)
    assert collect_license_spans(spark, texts) == list(expected)


def test_handles_edge_cases_in_custom_templates(spark):
    rows = [("one", "X", None)] * 2 + [
        ("echo", "a a a a", None),
        (None, "a", None),
        ("no", "", ""),
    ]
    templates_df = spark.createDataFrame(
        rows, "label string, text string, anchor string"
    )
    assert collect_license_spans(spark, ["x a a a a a"], templates_df) == [
        [("one", 0, 1, 1.0), ("echo", 1, 5, 1.0), ("echo", 2, 6, 1.0)]
    ]


def test_returns_one_row_per_input_row(spark):
    texts = [*EDGE_CASE_TEXTS, "cc by", "cc by"]
    result = scan_licenses(
        make_documents_df(spark, texts, [None] * len(EDGE_CASE_TEXTS) + [1, 1])
    )
    span_counts = [
        (doc_id, len(spans))
        for doc_id, spans in collect_sorted_rows(result, "doc_id", "spans")
    ]
    assert span_counts == [(None, 0)] * len(EDGE_CASE_TEXTS) + [(1, 1)] * 2
