"""Export bond histories as JSON envelope files for non-Spark consumers, and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import OrderedGroups
from macrotide.plans.bonds.records import HISTORY_KEY
from macrotide.scratch import materialize
from macrotide.sinks.envelopes import MAX_ENVELOPE_BYTES, write_envelopes
from macrotide.sinks.snapshots import SnapshotStore
from macrotide.sources.datasets import BOND_FIELDS, BOND_RECORD_SCHEMA
from macrotide.sources.envelopes import (
    explode_envelope_records,
    parse_envelopes,
    read_documents,
)

_ENVELOPE_SORT_COLUMNS = (*HISTORY_KEY, "envelope")


def export_histories(
    records: DataFrame,
    sources: DataFrame,
    location: str,
    max_bytes: int = MAX_ENVELOPE_BYTES,
    compress: bool = False,
) -> str:
    """Export all histories with provenance, replacing the last export; return the output directory."""
    return write_envelopes(
        records,
        sources,
        location,
        HISTORY_KEY,
        BOND_FIELDS,
        max_bytes=max_bytes,
        compress=compress,
    )


def _read_envelopes(spark: SparkSession, location: str) -> DataFrame:
    [directory] = SnapshotStore(spark, location).paths() or [location]
    documents_df = read_documents(spark, directory, "*.{json,json.gz}")
    envelopes_df = parse_envelopes(
        # Spark may write empty part files, and only skips them on read if they are uncompressed.
        documents_df.where(F.col("body") != ""),
        BOND_RECORD_SCHEMA,
        market_id="long",
        dataset="string",
        first_position="long",
    )
    # Fail on malformed input: unlike skipping a fund, skipping an envelope would silently leave a
    # gap in a history.
    parse_error = F.raise_error(F.format_string("%s is no JSON envelope", "file_name"))
    file_stem = F.regexp_replace("file_name", r"\.json(\.gz)?\z", "")
    return envelopes_df.select(
        F.when(F.col("readable"), F.col("data")).otherwise(parse_error).alias("data"),
        "meta.market_id",
        F.coalesce("meta.dataset", file_stem).alias("dataset"),
        F.coalesce("meta.first_position", F.lit(1)).alias("first_position"),
        F.coalesce("meta.data_sources", F.array()).alias("data_sources"),
    )


def _explode_records(envelopes_df: DataFrame, *extra_columns: str) -> DataFrame:
    source_count = F.size("data_sources").alias("source_count")
    records = explode_envelope_records(
        envelopes_df, *HISTORY_KEY, "first_position", source_count, *extra_columns
    )
    position = (F.col("first_position") + F.col("record_no") - 1).alias("position")
    return records.select(
        *HISTORY_KEY, position, *BOND_FIELDS, "source_count", *extra_columns
    )


def _extract_provenance(envelopes_df: DataFrame) -> DataFrame:
    sources = materialize(envelopes_df.select("dataset", "data_sources").distinct())
    if conflict := sources.groupBy("dataset").count().where(F.col("count") > 1).first():
        raise ValueError(
            f"the envelopes of {conflict.dataset} disagree about its sources"
        )
    return sources


def read_history_envelopes(spark: SparkSession, location: str) -> DataFrame:
    """Read raw string records from the current export or plain envelope directory at ``location``.

    An envelope with no dataset in its metadata is assumed to contain the full history of the
    dataset given by its file name.
    """
    return _explode_records(_read_envelopes(spark, location))


def read_with_provenance(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`read_history_envelopes` records and each ``dataset``'s ``data_sources``."""
    envelopes_df = materialize(_read_envelopes(spark, location))
    return _explode_records(envelopes_df), _extract_provenance(envelopes_df)


def restore_histories(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the raw ``bond_records`` and ``bond_sources`` tables from envelope files.

    ``seq`` preserves record order within each history. A missing ``market_id`` defaults to 0.
    """
    parsed_df = _read_envelopes(spark, location).fillna({"market_id": 0})
    envelopes_df = materialize(
        parsed_df.withColumn("envelope", F.monotonically_increasing_id())
    )
    sources = _extract_provenance(envelopes_df)
    # Derive seq from the record position and envelope number to avoid sorting the records.
    ordered_envelopes = OrderedGroups.measured(
        envelopes_df.select(*HISTORY_KEY, "envelope"), [], _ENVELOPE_SORT_COLUMNS
    )
    envelope_numbers_df = materialize(
        ordered_envelopes.number("envelope_no").rows().drop(*HISTORY_KEY)
    )
    records = _explode_records(
        join_lookup(envelopes_df, envelope_numbers_df, ["envelope"]), "envelope_no"
    )
    seq = (
        (F.col("position") - 1) * envelope_numbers_df.count() + F.col("envelope_no") - 1
    )
    return records.select(seq.alias("seq"), *HISTORY_KEY, *BOND_FIELDS), sources
