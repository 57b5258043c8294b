"""Read and decode landed responses from the daily bond service.

A valid body is ``{"data": {dataset: [record, ...]}, "meta": {"last_updated": ...}}``, where each
record maps field names to strings. Decoding is row-wise and requires no shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from macrotide.functions.documents import (
    build_map_keep_last,
    parse_document,
    trim_record,
)
from macrotide.operators.sizing import repartition_scan
from macrotide.sources.datasets import (
    BOND_DATASETS,
    BOND_FIELDS,
    SECURITIES,
    read_dataset,
    build_schema,
)

# The earliest date for which the service has quotes.
FIRST_TRADING_DAY = date(2006, 9, 29)

# The status assigned to requests that received no response.
NO_RESPONSE_STATUS = 400

EXTRA_FIELDS_SCHEMA = ArrayType(build_schema(field="string", value="string"))

_RECORDS_SCHEMA = ArrayType(MapType(StringType(), StringType()))
_BODY_SCHEMA = build_schema(
    data=MapType(StringType(), _RECORDS_SCHEMA),
    meta=build_schema(last_updated="string"),
)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bond responses, with enough partitions to decode them on all cores."""
    return repartition_scan(
        read_dataset(spark, data_dir, "bond_responses"), "response_id"
    )


def decode_responses(responses_df: DataFrame) -> DataFrame:
    """Replace ``body`` with ``is_json``, ``last_updated`` and ``data``, keeping every response."""
    # Use explode so Spark cannot inline the projection into later filters and re-parse the body.
    parsed_df = responses_df.withColumn(
        "_body", F.explode(F.array(parse_document(F.col("body"), _BODY_SCHEMA)))
    )
    data = F.col("_body.data")
    return parsed_df.withColumns(
        {
            "status": F.coalesce("status", F.lit(NO_RESPONSE_STATUS)),
            "is_json": F.col("_body").isNotNull(),
            "last_updated": F.col("_body.meta.last_updated"),
            "data": build_map_keep_last(F.map_keys(data), F.map_values(data)),
        }
    ).drop("body", "_body")


def get_securities_records() -> Column:
    """Return a decoded response's government securities records, or null if they are missing."""
    return F.try_element_at("data", F.lit(SECURITIES))


def get_response_date() -> Column:
    """Return the ``trading_date`` string of a decoded response's first securities record."""
    return F.try_element_at(
        trim_record(F.get(get_securities_records(), 0)), F.lit("trading_date")
    )


def drop_empty_responses(decoded_df: DataFrame) -> DataFrame:
    """Drop responses with no securities records (non-trading days), even if they have other data."""
    return decoded_df.where(F.array_size(get_securities_records()) > 0)


def explode_datasets(
    decoded_df: DataFrame, names: Sequence[str] | None = BOND_DATASETS
) -> DataFrame:
    """Explode to one row per ``dataset`` and trimmed ``record``, with a 1-based ``record_no``.

    ``names`` lists the datasets to keep; None keeps all.
    """
    datasets_df = decoded_df.select("*", F.explode("data").alias("dataset", "_records"))
    if names is not None:
        datasets_df = datasets_df.where(F.col("dataset").isin(*names))
    trimmed_records = F.posexplode(F.transform("_records", trim_record)).alias(
        "record_no", "record"
    )
    records_df = datasets_df.select("*", trimmed_records).drop("data", "_records")
    return records_df.withColumn("record_no", F.col("record_no") + 1)


def extract_declared_fields(records_df: DataFrame) -> DataFrame:
    """Replace ``record`` with one string column per declared field. Missing fields are null."""
    fields = {name: F.try_element_at("record", F.lit(name)) for name in BOND_FIELDS}
    return records_df.withColumns(fields).drop("record")


def extra_fields() -> Column:
    """Return the undeclared, non-null fields of ``record`` sorted by name, or null if none.

    The result is an array because, unlike a map, it can be compared and used as a grouping key.
    """
    undeclared = F.map_filter(
        "record", lambda name, value: ~name.isin(*BOND_FIELDS) & value.isNotNull()
    )
    return F.when(
        F.size(undeclared) > 0,
        F.sort_array(F.map_entries(undeclared)).cast(EXTRA_FIELDS_SCHEMA),
    )
