"""Stateful stream that emits an alert whenever an area's recession signal turns on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from macrotide.functions.numbers import DECIMALS, finite
from macrotide.operators.series import LONG_WINDOW_ROWS, SHORT_WINDOW_ROWS
from macrotide.plans.labour.recession import SIGNAL_THRESHOLD
from macrotide.streaming.files import (
    AVAILABLE_NOW,
    TriggerConfig,
    start,
    read_landing_stream,
)

# Dates are passed to pandas as epoch days, since its timestamps cover only a few centuries.
_STATE_SCHEMA = "last_day int, recent_rates array<double>, alerts int"
_OUTPUT_SCHEMA = "area_id long, alert_no int, seq long, day int, indicator double"
_ALERTS_SCHEMA = "area_id long, alert_no int, seq long, date date, indicator double"

_OBSERVATION_DTYPE = np.dtype(
    [("seq", np.int64), ("day", np.int32), ("u_rate", np.float64)]
)
_MIN_DAY_SENTINEL = int(np.iinfo(np.int32).min)


def _prefilter_partition(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop late and duplicate months before the shuffle, so a skewed area can't overload a task."""
    for chunk in chunks:
        rows = chunk.sort_values("seq")
        max_day = rows.groupby("area_id")["day"].cummax()
        yield rows[
            rows["day"]
            > max_day.groupby(rows["area_id"]).shift(fill_value=_MIN_DAY_SENTINEL)
        ]


def _drop_late_and_duplicate_rows(
    chunks: Iterable[pd.DataFrame], last_day: int
) -> np.ndarray:
    """Return the rows dated after ``last_day`` and all earlier arrivals, in arrival order.

    A row rejected within a subset is also rejected within the full input, so chunks are filtered
    incrementally. At most one row per day is buffered, however many rows the area has.
    """
    valid_rows = np.empty(0, _OBSERVATION_DTYPE)
    for chunk in chunks:
        new_rows = np.rec.fromarrays(
            [chunk[name] for name in _OBSERVATION_DTYPE.names], dtype=_OBSERVATION_DTYPE
        )
        rows = np.concatenate([valid_rows, new_rows])
        rows = rows[np.argsort(rows["seq"])]
        valid_rows = rows[
            rows["day"] > np.maximum.accumulate(np.append(last_day, rows["day"]))[:-1]
        ]
    return valid_rows


def _update_area_state(
    key: tuple[int], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    last_day, recent_rates, alert_count = state.getOption or (
        _MIN_DAY_SENTINEL,
        [np.nan] * LONG_WINDOW_ROWS,
        0,
    )
    rows = _drop_late_and_duplicate_rows(chunks, last_day)
    if not len(rows):
        return

    # The first window comes from the stored state and gives the indicator before this batch.
    rates = np.append(recent_rates, rows["u_rate"])
    windows = np.lib.stride_tricks.sliding_window_view(rates, LONG_WINDOW_ROWS)
    indicators = (
        windows[:, -SHORT_WINDOW_ROWS:].mean(axis=1) - windows.mean(axis=1)
    ).round(DECIMALS)
    signal = indicators >= SIGNAL_THRESHOLD
    onset_indices = np.flatnonzero(signal[1:] & ~signal[:-1])

    state.update(
        (
            int(rows["day"][-1]),
            rates[-LONG_WINDOW_ROWS:].tolist(),
            alert_count + len(onset_indices),
        )
    )
    if len(onset_indices):
        yield pd.DataFrame(
            {
                "area_id": key[0],
                "alert_no": alert_count + 1 + np.arange(len(onset_indices)),
                "seq": rows["seq"][onset_indices],
                "day": rows["day"][onset_indices],
                "indicator": indicators[1:][onset_indices],
            }
        )


def start_recession_alerts(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that writes each alert exactly once. Files must land in ``seq`` order.

    Late and duplicate months are ignored; a month without a finite rate is treated as missing.
    """
    rates_df = (
        read_landing_stream(spark, landing_dir, "labour_force", pace)
        .where(F.col("date").isNotNull())
        .select(
            "area_id",
            "seq",
            F.unix_date("date").alias("day"),
            finite(F.col("u_rate")).alias("u_rate"),
        )
    )
    grouped_by_area = rates_df.mapInPandas(
        _prefilter_partition, rates_df.schema
    ).groupBy("area_id")
    raw_alerts_df = grouped_by_area.applyInPandasWithState(
        _update_area_state,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    date_col = F.date_from_unix_date("day").alias("date")
    alerts_df = raw_alerts_df.select(
        "area_id", "alert_no", "seq", date_col, "indicator"
    )
    writer = alerts_df.writeStream.format("parquet").option(
        "path", f"{location}/alerts"
    )
    return start(writer, location, pace)


def read_recession_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Read all alerts emitted so far, numbered per area."""
    return spark.read.schema(_ALERTS_SCHEMA).parquet(f"{location}/alerts")
