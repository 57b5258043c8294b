"""Tests for SetSketch properties and for near-duplicate groups against a brute-force reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from macrotide.llm.batches import splitmix64
from macrotide.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from macrotide.llm.queries import near_duplicate_components
from macrotide.llm.setsketch import SetSketch
from macrotide.llm.shingles import JaccardSimilarity
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    invented_words,
    tokenize_on_whitespace,
    load_texts,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_dedup(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_on_whitespace(text)
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            min_root, max_root = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in texts
    )


def sketch_ranges(*ranges):
    elements = splitmix64(
        np.concatenate([np.arange(*bounds, dtype=np.uint64) for bounds in ranges])
    )
    return SetSketch(4096).of_sets(
        elements, np.array([end - start for start, end in ranges])
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = sketch_ranges((0, 700), (300, 9000), (0, 9000), (0, 0))
    assert (SetSketch.union(left, right) == union).all() and not empty.any()


@pytest.mark.parametrize(
    "other, jaccard",
    [((0, 900), 1), ((100, 1000), 0.8), ((0, 90), 0.1), ((900, 905), 0)],
)
def test_jaccard_estimate_is_within_tolerance(other, jaccard):
    sketches = sketch_ranges((0, 900), other)
    estimate = SetSketch(4096).similarity(
        sketches[0], 900, sketches[1:], np.diff(other)
    )
    assert estimate[0] == pytest.approx(jaccard, abs=0.02)


def test_near_duplicate_components_matches_brute_force(spark, sample_dir):
    result = collect_sorted_rows(near_duplicate_components(spark, sample_dir))
    assert result == brute_force_dedup(load_texts(spark, sample_dir), 2)


def test_large_sparse_component_stays_connected_when_tiled(spark):
    rng = Random(0)
    base_words = invented_words(0, 120)
    texts = [*EDGE_CASE_TEXTS, "X", "x\ny", "X  Y"]
    # Variants of variants: many are similar only to their parent, and some to no other document.
    variants = [base_words]
    for seed in range(1, 250):
        words = list(rng.choice(variants[:12]))
        for word in invented_words(seed, rng.randint(2, 9)):
            words[rng.randrange(len(words))] = word
        variants.append(words)
    # Boundary cases: 80 of 100 shingles shared, 79 of 100, and long texts differing only at the end.
    at_threshold, below_threshold, long_doc = map(
        invented_words, (300, 301, 302), (101, 101, 200_000)
    )
    variants += [
        at_threshold,
        at_threshold[:81],
        below_threshold,
        below_threshold[:80],
        long_doc,
        long_doc[:-5],
        long_doc[:150_000],
    ]
    texts += map(" ".join, variants)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), JaccardSimilarity(2), block_bytes=50_000
    )
    assert collect_sorted_rows(groups_df, *COLUMNS) == brute_force_dedup(
        dict(enumerate(texts)), 2
    )


@pytest.mark.usefixtures("everything_is_large")
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (" ".join(invented_words(seed, 80)) for seed in range(3))
    rows = [
        (3, first),
        (3, first),
        (None, first),
        (5, f"{first} more"),
        (5, second),
        (None, third),
    ]
    ids, texts = zip(
        *rows, (6, None), (7, ""), (8, "a b c"), (9, "A B  C"), (10, "a b")
    )
    documents_df = make_documents_df(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [
        (None, third),
        (3, first),
        (5, second),
        (6, None),
        (7, ""),
        (8, "a b c"),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *expected,
        (10, "a b"),
    ]
