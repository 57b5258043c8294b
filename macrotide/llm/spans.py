"""Merging of overlapping spans within a document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.operators.slicing import preceding_frame


def merge_spans(spans: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` intervals using a single shuffle.

    Returns one row per document, identified by ``key_columns``, with its sorted ``spans`` and their
    total length as ``covered``.
    """
    window = Window.partitionBy(*key_columns).orderBy("start", "end")
    prev_max_end = F.coalesce(F.max("end").over(preceding_frame(window)), F.lit(-1))
    numbered = spans.withColumn(
        "opens", (F.col("start") > prev_max_end).cast("int")
    ).withColumn("span_no", F.sum("opens").over(window))
    merged = numbered.groupBy(*key_columns, "span_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*key_columns).agg(
        F.sum(F.col("end") - F.col("start")).alias("covered"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
