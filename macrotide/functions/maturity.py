"""Bond tenure, issue date and maturity expressions. Each returns null if any input is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenure_years(tenure: Column) -> Column:
    """Extract the number from a tenure such as ``10Y``. The unit is ignored, so ``6M`` gives 6."""
    digits = F.regexp_substr(tenure, F.lit(r"(?s)\A[0-9]{1,4}(?=.\z)"))
    return digits.cast("int")


def maturity_date(year: Column, month: Column) -> Column:
    """Return the first day of the maturity month, since the source does not publish the day."""
    return F.make_date(year, month, F.lit(1))


def issued_date(year: Column, month: Column, years_of_tenure: Column) -> Column:
    """Return the first day of the maturity month minus the tenure, or null if before year 1."""
    issue_year = year - years_of_tenure
    return F.when(issue_year >= 1, F.make_date(issue_year, month, F.lit(1)))


def remaining_annual_payments(
    trade_date: Column, year: Column, month: Column
) -> Column:
    """Count remaining annual payments, including any in the trade month. Negative after maturity."""
    return year - F.year(trade_date) + (month >= F.month(trade_date)).cast("int")


def remaining_months(trade_date: Column, year: Column, month: Column) -> Column:
    """Count calendar months from trade to maturity, ignoring the day. Negative after maturity."""
    return 12 * (year - F.year(trade_date)) + month - F.month(trade_date)
