"""Table appends with audit metrics computed from the written files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.sinks.tables import Table


def append_with_audit(table: Table, df: DataFrame, date_column: str) -> DataFrame:
    """Append ``df`` and return the number of rows written (``day_rows``) per ``day``.

    Rows without a date are counted under a null ``day``. Each result row also includes the table's
    previous row count (``rows_before``) and the total number of rows appended (``rows_loaded``).
    """
    rows_before = table.read().count()
    rows_loaded, written_df = table.append_and_read_back(df)
    return written_df.groupBy(F.col(date_column).cast("date").alias("day")).agg(
        F.count("*").alias("day_rows"),
        F.lit(rows_before).cast("long").alias("rows_before"),
        F.lit(rows_loaded).cast("long").alias("rows_loaded"),
    )
