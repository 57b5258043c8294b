"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of shingles with their offsets. A text span
that matches ``t`` of a window's ``n`` shingles must match one of the ``n - t + 1`` rarest, so only
that prefix is joined (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
This module uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.llm.grams import explode_ngrams, scan_for_ngrams, tokenize_words
from macrotide.llm.spans import merge_spans
from macrotide.llm.tables import DOCUMENT_KEY, exclude_documents
from macrotide.operators.joins import join_lookup
from macrotide.scratch import materialize


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", tokenize_words("text").alias("words")).where(
        F.size("words") > 0
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    window_starts = items.withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    )
    passage = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    return window_starts.select("item_id", passage.alias("passage")).distinct()


def _shingle_count() -> Column:
    return F.size("words") - F.col("width") + 1


def _min_matching_shingles(containment: float) -> Column:
    return F.ceil(F.round(_shingle_count() * containment, 9))


def _select_prefix_shingles(
    shingles: DataFrame, hits: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, then drop those with no hits."""
    frequencies = hits.groupBy("gram").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("passage").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    ranked = join_lookup(shingles, frequencies, ["gram"]).withColumn(
        "rarity", F.row_number().over(rarest_first)
    )
    in_prefix = (
        F.col("rarity") <= _shingle_count() - _min_matching_shingles(containment) + 1
    )
    return ranked.where(in_prefix & F.col("frequency").isNotNull()).drop(
        "rarity", "frequency"
    )


def _find_verified_matches(
    hits: DataFrame, prefixes: DataFrame, containment: float
) -> DataFrame:
    window_size = F.size("words")
    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= window_size
    in_bounds = (start >= 0) & (start + window_size <= F.col("n_words"))
    candidate_words = F.slice(
        "context", start - F.col("context_start") + 1, window_size
    )

    def shingle_matches(position: Column) -> Column:
        return F.slice(candidate_words, position, F.col("width")) == F.slice(
            "words", position, F.col("width")
        )

    match_count = F.size(
        F.filter(F.sequence(F.lit(1), _shingle_count()), shingle_matches)
    )
    is_match = F.when(
        long_enough & in_bounds, match_count >= _min_matching_shingles(containment)
    )
    return (
        join_lookup(hits, prefixes, ["gram"], "inner")
        .where(is_match)
        .select(
            "row", "passage", start.alias("start"), (start + window_size).alias("end")
        )
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Find the spans of each ``text`` that match a window of a benchmark item (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a span when at least the ``containment`` fraction of its shingles appear at the same
    offsets. The default requires an exact word-for-word match.

    Returns one row per input row, including duplicates: ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit`` (number of words covered by a match), ``spans`` (merged word ranges, ``start``
    inclusive and ``end`` exclusive) and ``item_ids`` (distinct and sorted). A null text has no
    words, and an item without words has no windows. An item with a null id still produces matches
    but is omitted from ``item_ids``.
    """
    if not 0 < containment <= 1 or not 0 < shingle_words <= window_words:
        raise ValueError(
            "containment must be in (0, 1], and a shingle must fit in a window"
        )
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    passages = (
        windows.select("passage")
        .distinct()
        .withColumn("words", F.split("passage", " "))
    )
    shingles = explode_ngrams(passages, shingle_words)
    scan = scan_for_ngrams(
        documents, shingles, window_words - shingle_words, window_words
    )
    prefixes = materialize(_select_prefix_shingles(shingles, scan.hits, containment))
    matches = materialize(_find_verified_matches(scan.hits, prefixes, containment))

    item_matches = join_lookup(matches, windows, ["passage"], "inner")
    items_by_row = item_matches.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    contamination = merge_spans(matches, ["row"]).join(items_by_row, "row")
    return scan.documents.join(contamination, "row", "left").select(
        *DOCUMENT_KEY,
        "n_words",
        F.coalesce("covered", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents that contain a window of any benchmark item, preserving all columns."""
    contamination = find_contamination(
        documents, benchmark, window_words, min(window_words, 5)
    )
    return exclude_documents(documents, contamination.where(F.col("n_hit") > 0))
