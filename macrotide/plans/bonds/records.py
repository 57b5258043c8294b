"""Typed views of the raw string records, used as input to the bond analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions import maturity
from macrotide.functions.text import parse_date, parse_month, parse_number, parse_year
from macrotide.operators.dedup import dedup_last
from macrotide.operators.sizing import estimate_num_partitions
from macrotide.sources.datasets import BOND_MEASURES

# Each market has one history per dataset, and each history has one quote series per tenure.
HISTORY_KEY = ("market_id", "dataset")
SERIES_KEY = (*HISTORY_KEY, "tenure")
QUOTE_KEY = (*SERIES_KEY, "trading_date")

FIELD_PARSERS = {
    "trading_date": parse_date,
    "maturity_month": parse_month,
    "maturity_year": parse_year,
    **dict.fromkeys(BOND_MEASURES, parse_number),
}


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the date and numeric string columns. Unparseable values become null."""
    return records.withColumns(
        {name: parse(F.col(name)) for name, parse in FIELD_PARSERS.items()}
    )


def drop_zero_yields(
    typed_records: DataFrame, columns: Sequence[str] = ("tra_yie_close",)
) -> DataFrame:
    """Drop no-trade days, which the source reports as a yield of zero. Null yields are kept."""
    for name in columns:
        typed_records = typed_records.where(~F.col(name).eqNullSafe(0.0))
    return typed_records


def get_trades(records: DataFrame, *datasets: str) -> DataFrame:
    """Return the typed records of ``datasets``, dropping no-trade days but keeping duplicates."""
    return drop_zero_yields(
        parse_records(records.where(F.col("dataset").isin(*datasets)))
    )


def add_maturity_features(typed_records: DataFrame) -> DataFrame:
    """Add the numeric tenure, the issue date and the remaining time to maturity."""
    trading_date = F.col("trading_date")
    year = F.col("maturity_year")
    month = F.col("maturity_month")
    tenure_years = maturity.tenure_years(F.col("tenure"))
    return typed_records.withColumns(
        {
            "tenure_years": tenure_years,
            "issued_date": maturity.issued_date(year, month, tenure_years),
            "remaining_annual_payments": maturity.remaining_annual_payments(
                trading_date, year, month
            ),
            "remaining_months": maturity.remaining_months(trading_date, year, month),
        }
    )


def get_priced_records(records: DataFrame) -> DataFrame:
    """Return typed records that have a tenure, a trading date and a non-zero closing yield."""
    has_required_fields = (
        F.col("tenure").isNotNull() & F.col("trading_date").isNotNull()
    )
    return parse_records(records).where(
        has_required_fields & (F.col("tra_yie_close") != 0)
    )


def get_latest_quotes(records: DataFrame) -> DataFrame:
    """Deduplicate priced records, keeping the last one stored for each series and trading date.

    This leaves at most one quote per day, so per-series windows are bounded by the date range.
    """
    return dedup_last(
        get_priced_records(records).select(*QUOTE_KEY, "seq", *BOND_MEASURES), QUOTE_KEY
    )


def get_quotes_by_series(records: DataFrame) -> DataFrame:
    """Return :func:`get_latest_quotes` repartitioned by series, for use with window functions.

    The partition count scales with the input, so more records mean more tasks, not larger ones.
    """
    return get_latest_quotes(records).repartition(
        estimate_num_partitions(records.sparkSession, records.count()), *SERIES_KEY
    )
