"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketch registers.

1. Sketch each text during the scan, and collapse exact duplicates into one node.
2. Bucket the nodes that match on a band of registers. Only these candidates' texts are read again.
3. Compare each node with its leader, the most central node across its buckets. This links a group
   of any size with one comparison per member.
4. If a bucket still contains several groups, compare the nodes outside its main group with all its
   members, in tiles of bounded size. No candidate is dropped, and candidate pairs are never
   materialized as rows.
5. Compute the connected components of the verified edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.llm.batches import build_binary_array, iter_chunks, map_batches
from macrotide.llm.shingles import MAX_TEXTS_PER_CHUNK, JaccardSimilarity
from macrotide.llm.tables import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_distinct_documents,
    exclude_documents,
)
from macrotide.operators.components import connected_components
from macrotide.operators.joins import join_lookup, join_totals
from macrotide.scratch import materialize

_CHUNK_BYTES = 1 << 20


def _compute_sketches(documents: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(
            batches, "text", _CHUNK_BYTES, _CHUNK_BYTES // MAX_TEXTS_PER_CHUNK
        ):
            n_shingles, registers = similarity.sketch(chunk["text"])
            packed = build_binary_array(
                registers.ravel(), np.arange(len(n_shingles) + 1) * registers.shape[1]
            )
            with_counts = chunk.drop_columns("text").append_column(
                "n_shingles", pa.array(n_shingles)
            )
            yield with_counts.append_column("registers", packed)

    texts = select_keyed_texts(documents).withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "bytes": F.octet_length("text")}
    )
    sketch_columns = {"n_shingles": F.lit(0).cast("long"), "registers": F.lit(b"")}
    sketches = map_batches(
        texts, sketch_batches, texts.drop("text").withColumns(sketch_columns).schema
    )
    return sketches.withColumn("row", F.monotonically_increasing_id())


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct text that contains words, with its minimum ``doc_id``."""
    shared_columns = ["text_hash", "bytes", "n_shingles", "registers"]
    return (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *[F.any_value(name).alias(name) for name in shared_columns],
        )
    )


def _assign_lsh_buckets(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``node``, ``bucket`` and the node's ``centrality`` for buckets with multiple nodes."""
    band_bytes = 2 * similarity.band_registers
    bands = nodes.withColumn("band", F.explode(F.lit(list(range(similarity.bands)))))
    band_values = F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    band_hashes = bands.select("node", F.xxhash64("band", band_values).alias("values"))
    # The bucket id is a hash of its members, so buckets with the same nodes are deduplicated.
    buckets = band_hashes.groupBy("values").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("bucket")
    )
    candidate_buckets = materialize(buckets.where(F.col("size") > 1))
    members = join_lookup(band_hashes, candidate_buckets, ["values"], "inner")
    centrality = F.sum("size").over(Window.partitionBy("node"))
    return members.select("node", "bucket", centrality.alias("centrality")).distinct()


def _join_node_texts(
    nodes: DataFrame, members: DataFrame, documents: DataFrame
) -> DataFrame:
    candidates = materialize(
        nodes.join(members, "node", "semi").drop("digest", "copies", "bytes")
    )
    texts = join_lookup(
        select_keyed_texts(documents),
        candidates,
        DOCUMENT_KEY,
        "inner",
        nulls_equal=True,
    )
    return texts.drop(*DOCUMENT_KEY).dropDuplicates(["node"])


def _bucket_by_leader(members: DataFrame) -> DataFrame:
    """Regroup nodes into one bucket per leader, with the leader as the only active node."""
    with_leader = join_totals(
        members, ["bucket"], leader=F.max(F.struct("centrality", "node"))
    )
    assignments = with_leader.groupBy("node").agg(
        F.max("leader")["node"].alias("bucket")
    )
    followers = assignments.where(F.col("node") != F.col("bucket"))
    bucketed = followers.select(
        "bucket", F.explode(F.array("node", "bucket")).alias("node")
    ).distinct()
    return bucketed.withColumns(
        {"label": F.col("node"), "active": F.col("node") == F.col("bucket")}
    )


def _activate_unlinked_nodes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Mark nodes as active if they are not yet linked to their bucket's most central node."""
    merges = edges.withColumnRenamed("label", "node")
    labelled = members.join(merges, "node", "left")
    labelled = materialize(
        labelled.withColumn("label", F.coalesce("merged_into", "node"))
    )
    main_label = F.max_by("label", F.struct("centrality", "node"))
    return join_totals(labelled, ["bucket"], main=main_label).select(
        "bucket", "node", "label", (F.col("label") != F.col("main")).alias("active")
    )


def _compare_in_tiles(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_bytes: int,
) -> DataFrame:
    """Compare each bucket's active nodes with all its nodes and return the label pairs to merge."""
    node_bytes = (F.octet_length("text") + F.length("registers")).alias("weight")
    with_sizes = materialize(members.join(texts.select("node", node_bytes), "node"))

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_bytes
        )

    # Active nodes go in the first blocks and passive nodes in the rest, unless all fit in one.
    exceeds_block = F.sum("weight") > block_bytes
    with_block_counts = join_totals(
        with_sizes,
        ["bucket"],
        n_active=count_blocks(F.col("active")),
        n_passive=F.when(exceeds_block, count_blocks(~F.col("active"))).otherwise(0),
    )
    n_active = F.col("n_active")
    n_passive = F.col("n_passive")
    node_hash = F.xxhash64("node")
    in_active_block = F.col("active") | (n_passive == 0)
    passive_block = n_active + F.pmod(node_hash, n_passive)
    block = F.when(in_active_block, F.pmod(node_hash, n_active)).otherwise(
        passive_block
    )
    last_partner = n_active + F.when(in_active_block, n_passive).otherwise(0) - 1
    tiles = (
        with_block_counts.where(n_active > 0)
        .join(texts, "node")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .withColumn("first_block", F.least("block", "partner"))
        .withColumn("second_block", F.greatest("block", "partner"))
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return similarity.link_tile(tile)

    by_tile = tiles.groupBy("bucket", "first_block", "second_block")
    return by_tile.applyInArrow(compare_tile, "label long, merged_into long")


def _assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``digest`` and ``component_id`` for each text with an exact or near duplicate."""
    roots = connected_components(edges, "label", "merged_into")
    node_roots = roots.union(roots.select("root", "root").distinct())
    grouped = nodes.select("node", "digest", "doc_id", "copies").join(
        node_roots, "node", "left"
    )
    grouped = grouped.where(F.col("root").isNotNull() | (F.col("copies") > 1))
    grouped = materialize(grouped.withColumn("root", F.coalesce("root", "node")))
    with_component_id = join_totals(grouped, ["root"], component_id=F.min("doc_id"))
    return with_component_id.select("digest", "component_id")


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Group documents into connected components by the similarity of their ``text``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the
    group's minimum id) and ``kept`` (whether the row has that id). A text shorter than one shingle
    counts as a single shingle; a null text or one without words has none and matches nothing. Rows
    are compared by text even if ids are duplicated, and ``component_id`` is null only if all ids in
    the group are null. Each comparison loads two blocks of about ``block_bytes`` of text.
    """
    sketches = materialize(_compute_sketches(documents, similarity))
    nodes = materialize(_build_nodes(sketches))
    members = materialize(_assign_lsh_buckets(nodes, similarity))
    texts = materialize(_join_node_texts(nodes, members, documents))
    compare_args = (texts, similarity, block_bytes)
    leader_edges = materialize(
        _compare_in_tiles(_bucket_by_leader(members), *compare_args)
    )
    remaining_edges = _compare_in_tiles(
        _activate_unlinked_nodes(members, leader_edges), *compare_args
    )
    components = _assign_component_ids(nodes, leader_edges.union(remaining_edges))
    component_id = F.coalesce("component_id", "doc_id")
    return join_lookup(sketches, components, ["digest"]).select(
        *DOCUMENT_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Drop near duplicates, preserving all columns. Also deduplicates rows by id and text."""
    groups = find_near_duplicate_groups(documents, similarity)
    key_counts = groups.groupBy(*DOCUMENT_KEY, "kept").count()
    duplicate_keys = materialize(
        key_counts.where(~F.col("kept") | (F.col("count") > 1))
    )
    return exclude_documents(documents, duplicate_keys).union(
        select_distinct_documents(documents, duplicate_keys.where("kept"))
    )
