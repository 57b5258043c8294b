"""Incrementally merge bond service responses into the stored histories."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide import scratch
from macrotide.functions.dates import day_literal
from macrotide.functions.text import parse_date
from macrotide.jobs.bond_export import export_histories, restore_histories
from macrotide.operators.dedup import distinct_rows, reduce_by_key, top_n_per_key
from macrotide.operators.joins import join_lookup, join_nulls_equal
from macrotide.plans.bonds.quality import stamp_source_metadata
from macrotide.plans.bonds.records import HISTORY_KEY
from macrotide.plans.bonds.service import get_resume_points_from_days
from macrotide.scratch import materialize
from macrotide.sinks.partitioning import TimePartitioning
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sources.datasets import BOND_FIELDS, SCHEMAS, build_schema
from macrotide.sources.responses import (
    EXTRA_FIELDS_SCHEMA,
    extract_declared_fields,
    decode_responses,
    drop_empty_responses,
    explode_datasets,
    extra_fields,
    get_response_date,
)

log = logging.getLogger(__name__)

_RECORD_COLUMNS = (*HISTORY_KEY, *BOND_FIELDS, "extra_fields")
_STORED_SCHEMA = StructType(
    [
        *SCHEMAS["bond_records"],
        *build_schema(extra_fields=EXTRA_FIELDS_SCHEMA, day="date"),
    ]
)

# The maximum ``day`` and ``seq`` of each history, so a refresh need not scan the records for them.
_HISTORY_BOUNDS_SCHEMA = build_schema(
    market_id="long", dataset="string", day="date", seq="long"
)


@dataclass(frozen=True)
class RefreshReport:
    """Refresh result. ``gaps`` lists empty or missing histories by ``market_id`` and ``dataset``."""

    records_added: int
    gaps: DataFrame


def _add_day_column(records: DataFrame) -> DataFrame:
    return records.withColumn("day", parse_date(F.col("trading_date")))


def _null_extra_fields() -> Column:
    return F.lit(None).cast(EXTRA_FIELDS_SCHEMA)


def _get_history_bounds(records: DataFrame) -> DataFrame:
    return records.groupBy(*HISTORY_KEY).agg(
        F.max("day").alias("day"), F.max("seq").alias("seq")
    )


def _filter_pending_responses(
    responses: DataFrame, resume_points: DataFrame, today: date
) -> DataFrame:
    """Keep responses from each market's resume date through today, using literal scan bounds."""
    gaps = F.size("empty_datasets")
    reload_market_id = F.when(gaps > 0, F.col("market_id"))
    gap_count, min_resume_date, min_reload_id, max_reload_id = resume_points.agg(
        F.sum(gaps),
        F.min(F.when(gaps == 0, F.col("resume_date"))),
        F.min(reload_market_id),
        F.max(reload_market_id),
    ).first()
    scan_filter = F.col("request_date") >= day_literal(min_resume_date)
    if gap_count:
        log.warning(
            "%d histories are empty or missing; their markets start over", gap_count
        )
        scan_filter |= F.col("market_id").between(min_reload_id, max_reload_id)
    resume_dates = resume_points.drop("empty_datasets")
    joined = join_lookup(
        responses.where(scan_filter), resume_dates, ["market_id"], "inner"
    )
    return joined.where(F.col("request_date").between(F.col("resume_date"), today))


class BondHistory:
    """Deduplicated raw records for all markets, partitioned by year, with dataset provenance.

    Records are compared as exact strings, so a revised or reformatted quote is stored alongside
    the original. Records and provenance are always updated together, atomically.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = SnapshotTable(
            spark, location, _STORED_SCHEMA, TimePartitioning("day", "YEAR")
        )

    def records(self) -> DataFrame:
        """Return the records with the schema of the raw ``bond_records`` table."""
        return self._table.read().select(*SCHEMAS["bond_records"].names)

    def records_with_extra_fields(self) -> DataFrame:
        """Return the records with undeclared ``field``/``value`` pairs in ``extra_fields``."""
        return self._table.read().drop("day")

    def sources(self) -> DataFrame:
        """Return each dataset's provenance metadata, which is shared by all markets."""
        return self._table.read_companion("sources", SCHEMAS["bond_sources"])

    def start_from(self, records: DataFrame, sources: DataFrame) -> None:
        """Initialize from existing histories, keeping the first occurrence of each duplicate."""
        deduped = reduce_by_key(records, [*HISTORY_KEY, *BOND_FIELDS], distinct_rows)
        initial_records = _add_day_column(deduped).withColumn(
            "extra_fields", _null_extra_fields()
        )
        self._table.replace(
            initial_records,
            sources=sources,
            ends=_get_history_bounds(_add_day_column(records)),
        )

    def refresh(
        self, responses: DataFrame, today: date, keep_extra_fields: bool = False
    ) -> RefreshReport:
        """Append new records from the responses between each market's resume date and today.

        Stored records are never rewritten, and only the year partitions that the responses touch
        are scanned for duplicates. The refresh is atomic and idempotent. With
        ``keep_extra_fields``, undeclared fields are also stored and join the deduplication key.
        """
        bounds = self._table.read_companion("ends", _HISTORY_BOUNDS_SCHEMA)
        resume_points = materialize(
            get_resume_points_from_days(bounds.drop("seq"), responses)
        )
        decoded = decode_responses(
            _filter_pending_responses(responses, resume_points, today)
        )
        exploded = explode_datasets(
            drop_empty_responses(decoded).withColumn("about", get_response_date())
        )
        extras = extra_fields() if keep_extra_fields else _null_extra_fields()
        records = _add_day_column(
            extract_declared_fields(exploded.withColumn("extra_fields", extras))
        )

        last_seq = bounds.agg(F.max("seq")).first()[0] or 0
        with scratch.scope():
            new_records = self._unknown(
                records,
                last_seq,
                _RECORD_COLUMNS if keep_extra_fields else _RECORD_COLUMNS[:-1],
            )
            records_added = self._table.append(
                new_records,
                sources=stamp_source_metadata(self.sources(), today),
                ends=_get_history_bounds(
                    bounds.union(new_records.select(*_HISTORY_BOUNDS_SCHEMA.names))
                ),
            )
        log.info("%d bond records added", records_added)
        gaps = resume_points.select(
            "market_id", F.explode("empty_datasets").alias("dataset")
        )
        return RefreshReport(records_added, gaps)

    def compact(self) -> None:
        """Compact the small directories that each refresh adds into one directory per year."""
        self._table.replace(self._table.read())

    def _unknown(
        self, incoming: DataFrame, last_seq: int, dedup_columns: tuple[str, ...]
    ) -> DataFrame:
        """Return the records not yet stored, assigning a higher ``seq`` to later updates."""
        arrival_columns = ["about", "last_updated", "response_id", "record_no"]
        order = [F.asc_nulls_last(name) for name in (*arrival_columns, "dataset")]
        deduped = materialize(
            top_n_per_key(
                incoming.select(*_RECORD_COLUMNS, "day", *arrival_columns),
                dedup_columns,
                order,
            )
        )
        existing = self._table.read_partitions_of(deduped).select(*dedup_columns)
        new_records = join_nulls_equal(deduped, existing, dedup_columns, "left_anti")
        seq = F.monotonically_increasing_id() + last_seq + 1
        return materialize(new_records.orderBy(*order).withColumn("seq", seq))


def refresh_envelopes(
    envelopes_path: str,
    responses: DataFrame,
    today: date,
    location: str | None = None,
    compress: bool = True,
) -> RefreshReport:
    """Refresh histories stored as a directory of envelope files or as an export of them.

    The result is published to ``location`` (by default, the source path) and can be the input of
    the next run. Each file includes its provenance, and all files are published atomically.
    Every run rewrites the full histories, so files are ``*.json.gz`` unless ``compress`` is false.
    """
    spark = responses.sparkSession
    history = BondHistory(spark, scratch.new_folder(spark, "history"))
    history.start_from(*restore_histories(spark, envelopes_path))
    report = history.refresh(responses, today)
    export_histories(
        history.records(),
        history.sources(),
        location or envelopes_path,
        compress=compress,
    )
    return report
