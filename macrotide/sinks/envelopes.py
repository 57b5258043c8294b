"""Export tables as JSON envelopes with provenance metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import OrderedGroups
from macrotide.sinks.snapshots import SnapshotStore

MAX_ENVELOPE_BYTES = 2 * 1024 * 1024

# Every record repeats the field names, so even the fastest gzip level compresses well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_envelopes(
    df: DataFrame,
    provenance_df: DataFrame,
    location: str,
    keys: Sequence[str],
    fields: Sequence[str],
    order_by: str = "seq",
    max_bytes: int = MAX_ENVELOPE_BYTES,
    compress: bool = False,
) -> str:
    """Publish each ``keys`` group as JSON envelope files, replacing any previous export.

    An envelope must be parsed in full, so each group is split into consecutive chunks of about
    ``max_bytes`` of records. Each file's ``meta`` contains the keys, their ``data_sources`` from
    ``provenance_df``, and the ``first_position`` of its records within the group. Provenance
    entries with no matching rows produce an empty envelope. With ``compress``, files are written
    as ``*.json.gz``. Returns the output directory.
    """
    record = F.struct(*fields)
    # Estimate each field's JSON size as its name and value plus four quotes, a colon and a comma.
    record_bytes = sum(
        (
            F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
            for name in fields
        ),
        F.lit(sum(len(name) + 6 for name in fields)),
    )
    groups = OrderedGroups.measured(
        df.select(*keys, order_by, *fields), keys, [order_by]
    )
    chunks_df = groups.running_sums(_position=F.lit(1), _bytes=record_bytes).aggregate(
        F.min("_position").alias("first_position"),
        F.sort_array(
            F.collect_list(F.struct("_position", record.alias("record")))
        ).alias("placed"),
        per=[F.ceil(F.col("_bytes") / max_bytes).alias("part")],
    )
    join_keys = [key for key in keys if key in provenance_df.columns]
    data_sources = F.coalesce("data_sources", F.array()).alias("data_sources")
    unmatched_df = provenance_df.join(
        df.select(*join_keys).distinct(), join_keys, "anti"
    )
    enriched_df = join_lookup(chunks_df, provenance_df, join_keys)
    envelopes_df = enriched_df.unionByName(
        unmatched_df, allowMissingColumns=True
    ).select(
        F.coalesce("placed.record", F.array()).alias("data"),
        F.struct(*keys, "first_position", data_sources).alias("meta"),
    )
    writer = envelopes_df.write.option("maxRecordsPerFile", 1).option(
        "ignoreNullFields", False
    )
    if compress:
        writer = writer.options(**_GZIP_OPTIONS)
    return SnapshotStore(df.sparkSession, location).replace_with(writer.json)
