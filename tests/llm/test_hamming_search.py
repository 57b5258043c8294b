"""Tests for multi-index Hamming search against a brute-force k-NN reference."""

from random import Random

import pytest
from pyspark.sql import functions as F

from macrotide.llm.hamming_search import find_nearest_codes, sign_code
from macrotide.llm.queries import nearest_embeddings
from tests.comparison import collect_sorted_rows


def brute_force_knn(codes, queries, k):
    return [
        (query_id, rank, neighbour_id, distance)
        for query_id, query in sorted(queries)
        for rank, (distance, neighbour_id) in enumerate(
            sorted(((query ^ code).bit_count(), code_id) for code_id, code in codes)[
                :k
            ],
            start=1,
        )
    ]


def make_codes_df(spark, rows):
    df = spark.createDataFrame(rows, "id long, code binary")
    return df.withColumns(
        dict.fromkeys(["query", "distance", "bucket"], F.lit("other"))
    )


def test_nearest_embeddings_matches_brute_force(spark, sample_dir):
    codes = [
        (row.vec_id, sum((value > 0) << bit for bit, value in enumerate(row.embedding)))
        for row in spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
    ]
    expected = brute_force_knn(codes, [code for code in codes if code[0] % 20 == 0], 10)
    assert collect_sorted_rows(nearest_embeddings(spark, sample_dir)) == expected


@pytest.mark.usefixtures("everything_is_large")
def test_handles_ties_and_skewed_codes(spark):
    rng = Random(0)
    codes = [
        (code_id, rng.getrandbits(24) if code_id % 3 else 0xABCDEF)
        for code_id in range(150)
    ]
    rows = [(code_id, code.to_bytes(3)) for code_id, code in codes]
    result = find_nearest_codes(
        make_codes_df(spark, rows), make_codes_df(spark, rows[::7]), 4, shard_bytes=100
    )
    assert collect_sorted_rows(result) == brute_force_knn(codes, codes[::7], 4)


def test_handles_edge_case_rows_and_fewer_than_k_codes(spark):
    rows = [
        (1, b"\xff\xff"),
        (1, b"\xff\xff"),
        (2, b"\x80"),
        (3, None),
        (None, b"\x00"),
    ]
    queries_df = make_codes_df(spark, [(9, b"\x00\x00"), (8, None)])
    assert collect_sorted_rows(
        find_nearest_codes(make_codes_df(spark, rows), queries_df)
    ) == [(9, 1, 2, 1), (9, 2, 1, 16)]


def test_sign_code_sets_bits_only_for_positive_values(spark):
    vectors = [None, [], [1.0, None, float("nan"), -1.0, 0.0, 2.0, 0.0, 0.0, 3.0]]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "id long, vector array<float>"
    )
    codes_df = vectors_df.select("id", sign_code("vector"))
    assert collect_sorted_rows(codes_df) == [(0, None), (1, None), (2, b"\x84\x80")]
