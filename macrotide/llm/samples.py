"""Bounded training samples for the classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.operators.dedup import top_n_per_key
from macrotide.operators.joins import join_totals
from macrotide.scratch import materialize


def bottom_k_per_label(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows per ``label`` with the lowest ``draw``, a 64-bit hash.

    Hashes are uniformly distributed, so each label can be prefiltered to a small multiple of ``k``
    rows before it is shuffled to a single task.
    """
    with_totals = join_totals(materialize(df), ["label"], total=F.count("*"))
    candidates = with_totals.where(
        (F.col("draw") / 2.0**64 + 0.5) * F.col("total") <= 2 * k + 100
    )
    return top_n_per_key(candidates.drop("total"), ["label"], ["draw"], k).drop("place")


def collect_balanced_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect up to ``max_rows`` distinct ``label``/``text`` rows and ``max_bytes`` of text.

    Both limits are split equally across labels. Texts are never truncated and are sampled by hash,
    so the result does not depend on ids or partitioning. Rows with a null label or text are skipped.
    """
    hashed = examples.select("label", "text", F.xxhash64("text").alias("draw")).dropna()
    n_labels = max(1, examples.agg(F.count_distinct("label")).first()[0])
    sizes = hashed.select(
        "label", "draw", F.octet_length("text").alias("bytes")
    ).distinct()
    eligible = sizes.where(F.col("bytes") <= max_bytes // n_labels)
    candidates = bottom_k_per_label(eligible, max_rows // n_labels).withColumn(
        "so_far", F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    )
    sample_keys = candidates.where(F.col("so_far") <= max_bytes // n_labels).select(
        "label", "draw"
    )
    sample = (
        hashed.join(F.broadcast(sample_keys), ["label", "draw"], "semi")
        .distinct()
        .toArrow()
    )
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")]).drop_columns(
        "draw"
    )
