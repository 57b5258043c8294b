"""Queries that run each corpus operator on a full table in a data directory, with flat output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.decontamination import find_contamination
from macrotide.llm.hamming_search import find_nearest_codes, sign_code
from macrotide.llm.html_text import extract_main_text
from macrotide.llm.language_id import identify_languages, train_language_classifier
from macrotide.llm.license_templates import BASE_PHRASES
from macrotide.llm.licenses import scan_licenses
from macrotide.llm.lm_scoring import score_documents
from macrotide.llm.near_duplicates import find_near_duplicate_groups
from macrotide.llm.packing import pack_pieces
from macrotide.llm.sentence_dedup import remove_repeated_spans
from macrotide.llm.shingles import JaccardSimilarity
from macrotide.llm.tables import in_fold, read_documents, read_table
from macrotide.llm.tokenizing import tokenize_into_pieces
from macrotide.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from macrotide.operators.sizing import repartition_scan


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their placements and checksums."""
    pieces = tokenize_into_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that appear earlier in the corpus."""
    documents = read_documents(spark, data_dir)
    with_length = documents.select("doc_id", "text", F.length("text").alias("before"))
    n_removed = F.coalesce(F.col("before") - F.length("text"), F.lit(0)).cast("long")
    return remove_repeated_spans(with_length).select(
        "doc_id",
        "text",
        n_removed.alias("n_removed_chars"),
        (n_removed > 0).alias("changed"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of two-word shingles."""
    documents = read_documents(spark, data_dir)
    return find_near_duplicate_groups(
        documents, JaccardSimilarity(shingle_words=2)
    ).drop("text_hash")


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out a third for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(3, 1))
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    scores = score_toxicity(
        read_documents(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold(3, 1).alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    train_df = read_table(spark, data_dir, "documents").where(~in_fold(4, 2))
    classifier = train_language_classifier(train_df)
    return identify_languages(read_documents(spark, data_dir), classifier).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of them from training."""
    return score_documents(read_documents(spark, data_dir), held_out=in_fold(7, 2))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_join_sorted_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        repartition_scan(read_table(spark, data_dir, "pages"), "page_id")
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with ``BASE_PHRASES`` match positions."""
    base_spans = F.filter("spans", lambda span: span["phrase"].isin(*BASE_PHRASES))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).cast("long").alias("first_word"),
        F.array_max(base_spans["start"]).cast("long").alias("last_word"),
        _join_sorted_distinct(base_spans["label"]).alias("base_labels"),
        _join_sorted_distinct(F.col("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 20th vector id by Hamming distance of sign bits."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return find_nearest_codes(codes, codes.where(F.col("id") % 20 == 0))
