"""Schemas and readers for raw tables, each stored as ``<name>.parquet`` (a file or a folder)."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from macrotide import files

ISSUES = "investment_issues"
SECURITIES = "government_securities"
BILLS = "short_term_bills"
BOND_DATASETS = (ISSUES, SECURITIES, BILLS)

# Bond record fields, as named by the bond service: daily low, high and closing yield in percent,
# volume in millions, and the reported change in closing yield.
TRADE_MEASURES = (
    "tra_yie_low",
    "tra_yie_high",
    "tra_yie_close",
    "tot_vol",
    "daily_change",
)
BOND_MEASURES = ("coupon", *TRADE_MEASURES)
BOND_FIELDS = (
    "trading_date",
    "tenure",
    "maturity_month",
    "maturity_year",
    *BOND_MEASURES,
)

# Counts in thousands: labour force, employed, unemployed and outside the labour force.
# Rates in percent: participation rate, employment-to-population ratio and unemployment rate.
LABOUR_MEASURES = (
    "lf",
    "lf_employed",
    "lf_unemployed",
    "lf_outside",
    "p_rate",
    "ep_ratio",
    "u_rate",
)

PRICE_TABLE = "price_history"
PRICE_KEY = ("date", "premise_code", "item_code")


def build_schema(**column_types: object) -> StructType:
    """Build a schema of nullable columns from names and types, without needing a SparkSession."""
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _build_raw_price_schema(date_type: str) -> StructType:
    return build_schema(
        seq="long",
        source_file="string",
        date=date_type,
        premise_code="long",
        item_code="long",
        price="double",
    )


BOND_RECORD_SCHEMA = build_schema(**_string_fields(*BOND_FIELDS))
DIVIDEND_RECORD_SCHEMA = build_schema(year="long", dividend="double", bonus="double")
DATA_SOURCES_SCHEMA = ArrayType(
    build_schema(**_string_fields("name", "url", "date_collected", "notes"))
)
COLUMN_SPECS_SCHEMA = ArrayType(
    build_schema(**_string_fields("name", "field_type", "mode", "description"))
)

SCHEMAS = {
    "price_feed": _build_raw_price_schema("timestamp_ntz"),
    "price_archive": _build_raw_price_schema("string"),
    "item_lookup": build_schema(
        item_code="long",
        **_string_fields("item", "unit", "item_group", "item_category"),
    ),
    "premise_lookup": build_schema(
        premise_code="long",
        **_string_fields("premise", "address", "premise_type", "state", "district"),
    ),
    "bond_records": build_schema(
        seq="long", market_id="long", **_string_fields("dataset", *BOND_FIELDS)
    ),
    "bond_responses": build_schema(
        response_id="long",
        market_id="long",
        request_date="date",
        fetched_at="timestamp_ntz",
        status="integer",
        body="string",
    ),
    "bond_sources": build_schema(dataset="string", data_sources=DATA_SOURCES_SCHEMA),
    "fund_files": build_schema(**_string_fields("file_name", "body")),
    "labour_force": build_schema(
        seq="long",
        area_id="long",
        state="string",
        date="date",
        **dict.fromkeys(LABOUR_MEASURES, "double"),
    ),
    "market_areas": build_schema(market_id="long", area_id="long", state="string"),
    "load_marks": build_schema(**_string_fields("tablename", "latest_date")),
    "table_specs": build_schema(
        file_name="string",
        column_specs=COLUMN_SPECS_SCHEMA,
        **_string_fields("partition_type", "partition_field", "partition_range"),
    ),
}


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it starts no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from ``path`` using the schema of the raw table ``name``.

    Raises ``ValueError`` if a declared column is missing. Spark would otherwise read it as nulls,
    and downstream analyses would silently return no results.
    """
    if first_file := next(files.iter_data_files(spark, path), None):
        column_types = files.read_parquet_column_types(spark, first_file)
        missing_columns = [
            column
            for column in SCHEMAS[name].names
            if column not in column_types and f"/{column}=" not in first_file
        ]
        if missing_columns:
            raise ValueError(
                f"{path} is no {name} table: it lacks {', '.join(missing_columns)}"
            )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_dataset(
    spark: SparkSession, data_dir: str | Mapping[str, DataFrame], name: str
) -> DataFrame:
    """Read a raw table from a data folder, or from a mapping of table names to DataFrames."""
    if not isinstance(data_dir, Mapping):
        return read_parquet(spark, dataset_path(data_dir, name), name)
    if name not in data_dir:
        raise ValueError(
            f"{name} is needed, and is not among the tables {sorted(data_dir)}"
        )
    return data_dir[name].select(*SCHEMAS[name].names)
