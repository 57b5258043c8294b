"""k-means with deterministic initialisation.

MLlib's k-means starts from random centroids. Initialising from equal-count buckets of the first
feature makes runs reproducible, and guarantees clusters at least as tight as those buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from macrotide.operators.ordering import OrderedGroups
from macrotide.scratch import materialize

# Below this squared distance a point differs from a centroid only by rounding error in the mean.
_SQUARED_DISTANCE_EPSILON = 1e-24

Centroids = list[list[float]]


def k_means(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    k: int,
    tolerance: float = 0.005,
    max_passes: int = 1000,
) -> DataFrame:
    """Add a zero-based ``cluster``. No cluster is empty unless there are too few distinct points.

    Each pass is one aggregation that returns ``k`` rows. The algorithm converges when at most a
    fraction ``tolerance`` of the points lie nearer to another cluster's mean than to their own.
    Raises ``RuntimeError`` if that takes more than ``max_passes``.
    """
    df = materialize(df)
    row_count = df.count()
    ranked_df = (
        OrderedGroups.measured(df, [], [features[0], id_col]).number("_place").rows()
    )
    initial_clusters = _aggregate_clusters(
        ranked_df, features, _ntile_bucket(F.col("_place") - 1, row_count, k)
    )
    if not initial_clusters:
        return df.withColumn("cluster", F.lit(0))

    cluster, cluster_stats = _assign_clusters(
        df, features, [row.mean for row in initial_clusters], k
    )
    for _ in range(max_passes):
        centroids = [row.mean for row in cluster_stats]
        next_cluster, cluster_stats = _assign_clusters(
            df, features, centroids, k, previous=cluster
        )
        if sum(row.moved for row in cluster_stats) <= tolerance * row_count:
            return df.withColumn("cluster", cluster)
        cluster = next_cluster
    raise RuntimeError(f"k-means has not settled after {max_passes} passes")


def _ntile_bucket(index: Column, row_count: int, num_buckets: int) -> Column:
    """Return a zero-based ``ntile``: the first ``row_count % num_buckets`` buckets get an extra row."""
    size, remainder = divmod(row_count, num_buckets)
    starts = [
        bucket * size + min(bucket, remainder) for bucket in range(1, num_buckets)
    ]
    return sum(((index >= start).cast("int") for start in starts), F.lit(0))


def _squared_distances(features: Sequence[str], centroids: Centroids) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        diffs = [
            F.col(name) - coordinate for name, coordinate in zip(features, centroid)
        ]
        return sum(diff * diff for diff in diffs)

    return F.array(*[squared_distance(centroid) for centroid in centroids])


def _aggregate_clusters(
    df: DataFrame, features: Sequence[str], cluster: Column, *extra_aggs: Column
) -> list[Row]:
    mean = F.array(*[F.avg(name) for name in features]).alias("mean")
    return sorted(df.groupBy(cluster.alias("cluster")).agg(mean, *extra_aggs).collect())


def _assign_clusters(
    df: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    k: int,
    previous: Column | None = None,
) -> tuple[Column, list[Row]]:
    """Assign each point to its nearest centroid, reseeding empty clusters at the farthest point."""
    while True:
        distances = _squared_distances(features, centroids)
        min_distance = F.array_min(distances)
        cluster = (F.array_position(distances, min_distance) - 1).cast("int")
        is_reassigned = F.lit(True) if previous is None else cluster != previous
        cluster_stats = _aggregate_clusters(
            df, features, cluster, F.count_if(is_reassigned).alias("moved")
        )
        if len(cluster_stats) == k:
            return cluster, cluster_stats
        max_distance, *farthest_point = df.agg(
            F.max(F.array(min_distance, *features))
        ).first()[0]
        if max_distance <= _SQUARED_DISTANCE_EPSILON:
            return cluster, cluster_stats
        centroids = [*(centroids[row.cluster] for row in cluster_stats), farthest_point]
