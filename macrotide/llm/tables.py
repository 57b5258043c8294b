"""Readers for the corpus tables, and helpers for joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.operators.joins import join_lookup
from macrotide.operators.sizing import repartition_scan
from macrotide.scratch import materialize
from macrotide.sources.datasets import dataset_path

# Ids may be null or duplicated, so the join key combines the id with a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(dataset_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return repartition_scan(read_table(spark, data_dir, "documents"), "doc_id")


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``.

    Evaluates to false for a null id.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), text)


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and the full row as a ``document`` struct.

    Nesting the row avoids column name collisions.
    """
    row_struct = F.struct("*").alias("document")
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), row_struct)


def _join_on_document_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = materialize(keys.select(*DOCUMENT_KEY).distinct())
    return join_lookup(
        select_keyed_rows(documents), distinct_keys, DOCUMENT_KEY, how, nulls_equal=True
    )


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``keys`` on the document key, preserving all columns."""
    return _join_on_document_key(documents, keys, "anti").select("document.*")


def select_distinct_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per document that matches ``keys``, preserving all columns."""
    matched = _join_on_document_key(documents, keys, "semi")
    return matched.dropDuplicates(DOCUMENT_KEY).select("document.*")
