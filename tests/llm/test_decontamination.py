"""Tests for benchmark decontamination, using hand-written cases and a brute-force search."""

from random import Random

import pytest

from macrotide.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    invented_words,
    plain_words,
)

BENCHMARK_ITEM = invented_words(0, 14)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("large", [False, True])
def test_matches_brute_force_search(spark, request, large):
    if large:
        request.getfixturevalue("everything_is_large")
    rng = Random(0)

    def random_text(n_words):
        return " ".join(rng.choices(["a", "B,", "é"], [6, 3, 1], k=n_words))

    items = [
        (item_id, random_text(size))
        for item_id, size in enumerate([0, 4, 5, 7, 9, 10, 11, 40, 80])
    ]
    texts = [*EDGE_CASE_TEXTS, *[random_text(rng.randint(1, 150)) for _ in range(80)]]
    expected = []
    for doc_id, words in enumerate(map(plain_words, texts)):
        hit_positions, matched_item_ids = set(), set()
        for item_id, item_words in (
            (key, plain_words(text)) for key, text in items if text
        ):
            size = min(len(item_words), 10)
            windows = [
                item_words[start : start + size]
                for start in range(len(item_words) - size + 1)
            ]
            for start in range(len(words)):
                if words[start : start + size] in windows:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
        expected.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_item_ids))
        )
    result = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert (
        collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_finds_match_at_end_of_long_text(spark):
    words = [*BENCHMARK_ITEM[:9], *invented_words(1, 200_000), *BENCHMARK_ITEM[3:]]
    benchmark_df = make_benchmark_df(
        spark,
        [(None, " ".join(BENCHMARK_ITEM)), (7, " ".join(BENCHMARK_ITEM)), (7, None)],
    )
    row = find_contamination(
        make_documents_df(spark, [" ".join(words)]), benchmark_df
    ).first()
    assert (row.spans, row.item_ids) == ([(200_009, 200_020)], [7])


def test_lower_containment_threshold_allows_one_differing_word(spark):
    texts = [
        " ".join(["other", *BENCHMARK_ITEM[1:10]]),
        " ".join(["two", "others", *BENCHMARK_ITEM[2:10]]),
    ]
    documents_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(BENCHMARK_ITEM))])
    result = find_contamination(documents_df, benchmark_df, containment=0.8)
    assert collect_sorted_rows(result, "doc_id", "n_hit") == [(0, 10), (1, 0)]


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    leaked_text = " ".join(BENCHMARK_ITEM).upper()
    documents_df = make_documents_df(
        spark, [leaked_text, "a", leaked_text, None, "b", "b"], [1, 1, None, None, 2, 2]
    )
    clean_df = drop_contaminated(
        documents_df, make_benchmark_df(spark, [(1, " ".join(BENCHMARK_ITEM))])
    )
    assert clean_df.columns == documents_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "a"),
        (2, "b"),
        (2, "b"),
    ]
    assert drop_contaminated(documents_df, make_benchmark_df(spark, [])).count() == 6
