"""Table specs: column names, types, modes, descriptions and partitioning."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from macrotide.sinks.partitioning import RangePartitioning, TimePartitioning

FIELD_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
}
_TYPE_NAMES = {data_type: name for name, data_type in FIELD_TYPES.items()}

# Narrower types that can be widened to each declared type without loss.
_SMALL_INTEGERS = (ByteType, ShortType, IntegerType)
_WIDENING_SOURCE_TYPES = {
    LongType(): _SMALL_INTEGERS,
    DoubleType(): (FloatType, *_SMALL_INTEGERS),
    TimestampNTZType(): (DateType,),
}
_PARTITION_FIELD_TYPES = {
    TimePartitioning: ("DATE", "TIMESTAMP"),
    RangePartitioning: ("INTEGER",),
}

NAME_PATTERN = "[a-z0-9_]+"


class SchemaMismatchError(ValueError):
    """Raised when an input schema is incompatible with the table spec."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning. Raises ``ValueError`` on creation if invalid."""

    name: str
    schema: StructType
    partitioning: TimePartitioning | RangePartitioning | None = None

    def __post_init__(self) -> None:
        column_names = self.schema.names
        if not column_names or len(set(column_names)) < len(column_names):
            raise ValueError("a table needs at least one column, and no column twice")
        for name in (self.name, *column_names):
            if not re.fullmatch(NAME_PATTERN, name):
                raise ValueError(
                    f"the name {name!r} is not made of a-z, 0-9 and underscores"
                )
        if not all(_get_type_name(field) for field in self.schema):
            raise ValueError(f"columns must be of the types {', '.join(FIELD_TYPES)}")
        if partitioning := self.partitioning:
            allowed_types = _PARTITION_FIELD_TYPES[type(partitioning)]
            column_types = {
                field.name: _TYPE_NAMES.get(field.dataType) for field in self.schema
            }
            if column_types.get(partitioning.field) not in allowed_types:
                raise ValueError(
                    f"{partitioning.field!r} is no declared {' or '.join(allowed_types)} column"
                )

    @classmethod
    def from_declaration(cls, name: str, declaration: Mapping) -> "TableSpec":
        """Parse a ``table_specs`` row. An unknown partition type is treated as unpartitioned."""
        fields = [
            _parse_field(column_spec or {})
            for column_spec in declaration["column_specs"] or []
        ]
        return cls(name, StructType(fields), _parse_partitioning(declaration))

    def to_declaration(self) -> dict:
        """Serialize the spec to the format that :meth:`from_declaration` parses."""
        column_specs = [
            {
                "name": field.name,
                "field_type": _get_type_name(field),
                "mode": _get_field_mode(field),
                "description": field.metadata.get("comment"),
            }
            for field in self.schema
        ]
        match self.partitioning:
            case TimePartitioning(field, granularity):
                option_values = ("TIME", field, granularity)
            case RangePartitioning(field, interval):
                option_values = ("INTEGER", field, str(interval))
            case _:
                option_values = (None, None, None)
        option_names = ("partition_type", "partition_field", "partition_range")
        return {"column_specs": column_specs, **dict(zip(option_names, option_values))}

    @property
    def partition_column(self) -> str | None:
        """The name of the derived partition column, or None if the table is unpartitioned."""
        name = self.partitioning.name if self.partitioning else None
        while name in self.schema.names:
            name += "_key"
        return name

    def check(self, input_schema: StructType) -> None:
        """Raise :class:`SchemaMismatchError` on undeclared, mistyped or missing required columns."""
        errors = []
        for field in input_schema:
            if field.name not in self.schema.names:
                errors.append(f"{field.name} is not declared")
            elif not _is_compatible_type(
                self.schema[field.name].dataType, field.dataType
            ):
                errors.append(f"{field.name} cannot be {field.dataType.simpleString()}")
        for field in self.schema:
            if not field.nullable and field.name not in input_schema.names:
                errors.append(f"{field.name} is required")
        if errors:
            raise SchemaMismatchError(f"table {self.name}: {'; '.join(errors)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns by name to match the schema. Missing optional columns are null.

        A null in a required column fails the write job.
        """
        self.check(df.schema)

        def conform_column(field: StructField) -> Column:
            value = F.col(field.name) if field.name in df.columns else F.lit(None)
            if not field.nullable:
                value = F.coalesce(
                    value, F.raise_error(f"{self.name}.{field.name} is required")
                )
            return value.cast(field.dataType).alias(field.name, metadata=field.metadata)

        return df.select(*[conform_column(field) for field in self.schema])


def _get_field_mode(field: StructField) -> str:
    if isinstance(field.dataType, ArrayType):
        return "REPEATED"
    return "NULLABLE" if field.nullable else "REQUIRED"


def _get_type_name(field: StructField) -> str | None:
    data_type = field.dataType
    return _TYPE_NAMES.get(
        data_type.elementType if _get_field_mode(field) == "REPEATED" else data_type
    )


def _is_compatible_type(declared_type: DataType, input_type: DataType) -> bool:
    narrower_types = (NullType, *_WIDENING_SOURCE_TYPES.get(declared_type, ()))
    return input_type == declared_type or isinstance(input_type, narrower_types)


def _parse_field(column_spec: Mapping) -> StructField:
    type_name = column_spec.get("field_type")
    description = column_spec.get("description")
    if type_name not in FIELD_TYPES:
        raise ValueError(
            f"the field type {type_name!r} is none of {', '.join(FIELD_TYPES)}"
        )
    mode = column_spec.get("mode")
    return StructField(
        column_spec.get("name") or "",
        (
            ArrayType(FIELD_TYPES[type_name])
            if mode == "REPEATED"
            else FIELD_TYPES[type_name]
        ),
        nullable=mode != "REQUIRED",
        metadata={"comment": description} if description else {},
    )


def _parse_partitioning(
    declaration: Mapping,
) -> TimePartitioning | RangePartitioning | None:
    field = declaration["partition_field"]
    partition_range = declaration["partition_range"]
    if declaration["partition_type"] == "TIME":
        return TimePartitioning(field, partition_range)
    if declaration["partition_type"] == "INTEGER":
        if not re.fullmatch(r"[+-]?[0-9]+", partition_range or ""):
            raise ValueError(f"the interval {partition_range!r} is no integer")
        return RangePartitioning(field, int(partition_range))
    return None
