"""Detect license names and notices using n-gram diagonal voting.

An n-gram at word position ``p`` in a document and offset ``o`` in a template votes for the diagonal
``p - o``, the implied start of the template. An exact copy puts all its votes on one diagonal, and
each inserted or deleted word shifts the remaining votes to an adjacent one. The implementation uses
only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.llm.grams import explode_ngrams, scan_for_ngrams, tokenize_words
from macrotide.llm.license_templates import build_standard_templates
from macrotide.llm.tables import DOCUMENT_KEY
from macrotide.operators.joins import join_lookup

_TEMPLATE_COLUMNS = ("template", "label", "phrase", "size", "width")


def _join_and_pad_words(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _build_template_ngrams(templates: DataFrame, ngram_size: int) -> DataFrame:
    tokenized_df = templates.select(
        "label", "anchor", tokenize_words("text").alias("words")
    )
    valid_df = tokenized_df.where(F.col("label").isNotNull() & (F.size("words") > 0))
    ngram_words = F.slice("words", F.col("offset") + 1, F.col("width"))
    anchor_text = _join_and_pad_words(tokenize_words("anchor"))
    ngram_text = _join_and_pad_words(ngram_words)
    return explode_ngrams(valid_df, ngram_size).select(
        F.xxhash64("label", "anchor", "words").alias("template"),
        "label",
        F.when(F.col("anchor").isNull(), F.array_join("words", " ")).alias("phrase"),
        F.size("words").alias("size"),
        "width",
        "offset",
        "gram",
        ngram_words.alias("members"),
        (anchor_text.contains(ngram_text) | ngram_text.contains(anchor_text)).alias(
            "anchored"
        ),
    )


def _group_hits_by_diagonal(hits_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Collect matched template offsets per diagonal, comparing words to drop hash collisions."""
    votes_df = join_lookup(hits_df, ngrams_df, ["gram"], "inner").where(
        F.slice("context", 1, F.col("width")) == F.col("members")
    )
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    # All downstream steps operate per document, so the votes are shuffled only once.
    return (
        votes_df.repartition("row")
        .groupBy("row", *_TEMPLATE_COLUMNS, diagonal)
        .agg(
            F.collect_set("offset").alias("offsets"),
            F.min("position").alias("start"),
            F.max(F.col("position") + F.col("width")).alias("end"),
            F.bool_or("anchored").alias("anchored"),
        )
    )


def _merge_adjacent_diagonals(diagonals_df: DataFrame, max_drift: int) -> DataFrame:
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    # Consecutive copies are a full template length apart, so they are never merged.
    allowed_drift = F.when(
        F.col("phrase").isNull(), F.least(F.lit(max_drift), F.col("size") / 2)
    )
    is_within_drift = (
        F.col("diagonal") - F.lag("diagonal").over(window) <= allowed_drift
    )
    runs_df = diagonals_df.withColumn(
        "opens", F.when(is_within_drift, 0).otherwise(1)
    ).withColumn("run_no", F.sum("opens").over(window))
    return runs_df.groupBy("row", *_TEMPLATE_COLUMNS, "run_no").agg(
        F.array_distinct(F.flatten(F.collect_set("offsets"))).alias("offsets"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.bool_or("anchored").alias("anchored"),
    )


def _filter_verified_matches(runs_df: DataFrame, min_coverage: float) -> DataFrame:
    word_offsets = F.transform(
        "offsets", lambda offset: F.sequence(offset, offset + F.col("width") - 1)
    )
    matched_count = F.size(F.array_distinct(F.flatten(word_offsets)))
    # Both missing template words and extra words inside the span lower the score.
    score = matched_count / F.greatest(F.col("size"), F.col("end") - F.col("start"))
    is_exact_match = F.size("offsets") == F.col("size") - F.col("width") + 1
    is_fuzzy_match = F.col("anchored") & (score >= min_coverage)
    is_match = F.when(F.col("phrase").isNotNull(), is_exact_match).otherwise(
        is_fuzzy_match
    )
    return runs_df.where(is_match).withColumn("score", score)


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    ngram_size: int = 3,
    max_drift: int = 8,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Find the spans of each ``text`` that match a template (``label``, ``text``, ``anchor``).

    A template without an anchor is a phrase and requires an exact match. A template with an anchor
    is a notice: the anchor words and at least the fraction ``min_coverage`` of all its words must
    match, with at most ``max_drift`` words inserted or deleted at any one position.

    Returns one row per input row, including duplicates: ``doc_id``, ``text_hash``, ``n_words`` and
    ``spans`` in text order, each with ``start``, ``end`` (zero-based word offsets, end exclusive),
    ``label``, ``score`` (0 to 1) and ``phrase`` (null for a notice). A null text has zero words.
    Templates with no label or no words are ignored, and duplicate templates count once.
    """
    if templates is None:
        templates = build_standard_templates(documents.sparkSession)
    ngrams_df = _build_template_ngrams(templates, ngram_size)
    scan = scan_for_ngrams(documents, ngrams_df, before=0, after=ngram_size)
    matches_df = _filter_verified_matches(
        _merge_adjacent_diagonals(
            _group_hits_by_diagonal(scan.hits, ngrams_df), max_drift
        ),
        min_coverage,
    )
    span = F.struct("start", "end", "label", "score", "phrase")
    spans_df = matches_df.groupBy("row").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    return scan.documents.join(spans_df, "row", "left").select(
        *DOCUMENT_KEY, "n_words", F.coalesce("spans", F.array()).alias("spans")
    )
