"""Test the corpus reports against reference SQL and on empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from macrotide.llm import queries, sql
from tests.comparison import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_TEXTS

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc by/MIT\nLicense",
        "the GNU general public",
        "apache licenseé cc",
    ]
    pq.write_table(
        pa.table({"doc_id": range(12), "text": texts}), data_dir / "documents.parquet"
    )
    benchmark_items = {
        "item_id": [2, 10, 3, 4, 5],
        "text": ["TEXT twice", "same", None, "!", "école"],
    }
    pq.write_table(pa.table(benchmark_items), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.license_mentions, sql.BASE_LICENSE_MATCHES),
        (queries.document_likelihoods, sql.UNIGRAM_SCORES),
    ],
    ids=["overlap", "licenses", "likelihoods"],
)
def test_report_matches_reference_sql(spark, request, tables, report, statement):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    assert_tables_equal(
        report(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.packed_pieces,
        queries.deduplicated_texts,
        queries.near_duplicate_components,
        queries.toxicity_scores,
        queries.document_languages,
        queries.benchmark_overlap,
        queries.page_texts,
        queries.license_mentions,
        queries.document_likelihoods,
        queries.nearest_embeddings,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_reports(spark, sample_dir, tmp_path, report):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert report(spark, str(tmp_path)).collect() == []
