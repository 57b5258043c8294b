"""Validate table specs and create the tables that they declare."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import GRAINS
from macrotide.functions.text import parse_integer
from macrotide.sinks.specs import FIELD_TYPES, NAME_PATTERN, TableSpec
from macrotide.sinks.tables import Warehouse
from macrotide.sources.datasets import create_local_df, build_schema

log = logging.getLogger(__name__)

_SPEC_SUFFIX = "_schema.json"


def _spec_validation_error() -> Column:
    """Return the first validation error for a ``table_specs`` row, or null if it is valid."""

    def is_valid_name(name: Column) -> Column:
        return name.rlike(rf"\A{NAME_PATTERN}\z")

    column_names = F.col("column_specs.name")
    partition_range = F.col("partition_range")
    partition_column = F.filter(
        "column_specs", lambda spec: spec["name"] == F.col("partition_field")
    )
    field_type = F.get(partition_column, 0)["field_type"]
    partition_type = F.col("partition_type")
    requirements = {
        "a name of a-z, 0-9 and underscores": is_valid_name(F.col("table_name")),
        "columns": F.size(column_names) > 0,
        "column names of a-z, 0-9 and underscores": F.forall(
            column_names, is_valid_name
        ),
        "distinct column names": F.size(F.array_distinct(column_names))
        == F.size(column_names),
        "known field types": F.forall(
            "column_specs.field_type", lambda x: x.isin(*FIELD_TYPES)
        ),
        "a partition field and range that fit the partition type": (
            F.when(
                partition_type == "TIME",
                field_type.isin("DATE", "TIMESTAMP") & partition_range.isin(*GRAINS),
            )
            .when(
                partition_type == "INTEGER",
                (field_type == "INTEGER") & (parse_integer(partition_range) > 0),
            )
            .otherwise(True)
        ),
    }
    violations = [
        F.when(~condition.eqNullSafe(True), message)
        for message, condition in requirements.items()
    ]
    return F.concat(F.lit("it needs "), F.coalesce(*violations))


def validate_specs(specs: DataFrame) -> DataFrame:
    """Keep the specs that declare a table, adding ``table_name`` and any error as ``problem``."""
    file_name = F.col("file_name")
    table_specs = specs.where(
        file_name.endswith(_SPEC_SUFFIX) & ~file_name.contains("template")
    )
    named_specs = table_specs.withColumn(
        "table_name", F.left(file_name, F.length(file_name) - len(_SPEC_SUFFIX))
    )
    return named_specs.withColumn("problem", _spec_validation_error())


def create_tables(
    specs: DataFrame,
    warehouse: Warehouse,
    amend: Callable[[TableSpec], TableSpec] = lambda spec: spec,
) -> DataFrame:
    """Create each table declared in ``specs`` that does not already exist in the warehouse.

    Returns ``table_name``, ``status`` (``successful``, ``exists`` or ``failed``), ``column_count``,
    ``partitioned_by`` and, for failures, the error in ``problem``. Existing tables and their rows
    are left unchanged, and one failure does not block the other tables. ``amend`` can override a
    valid spec before its table is created.
    """
    spark = warehouse.spark
    failure_schema = build_schema(table_name="string", refusal="string")
    validated = validate_specs(specs).withColumn(
        "existed", F.col("table_name").isin(warehouse.names())
    )
    failures = []
    for row in validated.where(
        F.col("problem").isNull() & ~F.col("existed")
    ).toLocalIterator():
        try:
            warehouse.ensure(
                amend(TableSpec.from_declaration(row.table_name, row.asDict(True)))
            )
        except (ValueError, OSError, Py4JJavaError) as error:
            log.warning("table %s was not created: %s", row.table_name, error)
            failures.append((row.table_name, str(error)))

    error = F.coalesce("problem", "refusal")
    is_ok = error.isNull()
    is_partitioned = F.col("partition_type").isin("TIME", "INTEGER")
    status = (
        F.when(~is_ok, "failed")
        .when(F.col("existed"), "exists")
        .otherwise("successful")
    )
    return validated.join(
        create_local_df(spark, failures, failure_schema), "table_name", "left"
    ).select(
        "table_name",
        status.alias("status"),
        F.when(is_ok, F.size("column_specs")).alias("column_count"),
        F.when(is_ok & is_partitioned, F.col("partition_field")).alias(
            "partitioned_by"
        ),
        error.alias("problem"),
    )
