"""Single-pass search of a corpus for the word n-grams of a smaller table.

This module uses only built-in Spark functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.tables import DOCUMENT_KEY, select_keyed_texts
from macrotide.scratch import materialize

# Every ASCII character except digits and lowercase letters is a word separator.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The Bloom filter has at most 2**20 blocks of 64 bits, regardless of the number of target n-grams.
_BLOOM_BLOCK_BITS = 20
_BLOOM_NUM_HASHES = 3


def tokenize_words(text: str | Column) -> Column:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lowered, _SEPARATOR_PATTERN), "")


def _ngram_hash(width: Column, max_words: int) -> Column:
    """Hash the n-gram of ``words`` starting at ``position``, ignoring out-of-range indices."""
    tokens = [F.get("words", F.col("position") + i) for i in range(max_words)]
    return F.xxhash64(width, *tokens)


def explode_ngrams(patterns: DataFrame, ngram_size: int) -> DataFrame:
    """Explode each non-empty ``words`` array into one row per n-gram.

    Adds the columns ``offset``, ``width`` and ``gram`` (the n-gram hash). A pattern with fewer
    than ``ngram_size`` words produces a single n-gram.
    """
    width = F.least(F.size("words"), F.lit(ngram_size))
    positions = F.explode(F.sequence(F.lit(0), F.size("words") - width))
    return (
        patterns.withColumn("position", positions)
        .withColumns({"width": width, "gram": _ngram_hash(width, ngram_size)})
        .withColumnRenamed("position", "offset")
    )


def _bloom_block_index() -> Column:
    return F.shiftrightunsigned("gram", 64 - _BLOOM_BLOCK_BITS)


def _bloom_bit_mask() -> Column:
    bit_positions = [
        F.shiftright("gram", 6 * probe).bitwiseAND(63)
        for probe in range(_BLOOM_NUM_HASHES)
    ]
    one = F.lit(1).cast("long")
    masks = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _explode_rolling_ngrams(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    tokenized = select_keyed_texts(documents).select(
        F.monotonically_increasing_id().alias("row"),
        *DOCUMENT_KEY,
        tokenize_words("text").alias("words"),
    )
    # Whole-stage codegen passes ``words`` by reference, so the array is not copied per word.
    exploded = tokenized.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    hashes = F.array(*[_ngram_hash(F.lit(width), width) for width in widths])
    return exploded.select("*", F.posexplode_outer(hashes).alias("width_no", "gram"))


@dataclass(frozen=True)
class NgramScanResult:
    """The result of a single corpus scan. ``row`` uniquely identifies an input row.

    ``documents`` has ``row``, ``doc_id``, ``text_hash`` and ``n_words``. ``hits`` has ``row``,
    ``n_words``, ``position``, ``gram``, and the surrounding words as ``context``, which begins at
    word ``context_start``. It contains every occurrence of a target n-gram, plus a few Bloom
    filter false positives.
    """

    documents: DataFrame
    hits: DataFrame


def scan_for_ngrams(
    documents: DataFrame, target_ngrams: DataFrame, before: int, after: int
) -> NgramScanResult:
    """Hash every rolling n-gram of every text and keep those that may be in ``target_ngrams``.

    ``target_ngrams`` is the output of :func:`explode_ngrams`. Each hit's context includes up to
    ``before`` words preceding its position and ``after`` words starting at it, so later steps do
    not need to read the texts again.
    """
    widths = target_ngrams.agg(F.collect_set("width")).first()[0] or [1]
    bloom_filter = target_ngrams.groupBy(_bloom_block_index().alias("block")).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    joined = _explode_rolling_ngrams(documents, sorted(widths)).join(
        F.broadcast(bloom_filter), _bloom_block_index() == F.col("block"), "left"
    )
    is_hit = F.col("bits").isNotNull() & (
        F.col("bits").bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask()
    )
    is_first = (F.coalesce("position", F.lit(0)) == 0) & (F.col("width_no") == 0)
    start = F.greatest(F.col("position") - before, F.lit(0))
    filtered = materialize(
        joined.where(is_hit | is_first).select(
            "row",
            *DOCUMENT_KEY,
            F.size("words").cast("long").alias("n_words"),
            "position",
            "gram",
            start.alias("context_start"),
            F.slice("words", start + 1, F.col("position") - start + after).alias(
                "context"
            ),
            is_hit.alias("is_hit"),
            is_first.alias("is_first"),
        )
    )
    return NgramScanResult(
        documents=filtered.where("is_first").select("row", *DOCUMENT_KEY, "n_words"),
        hits=filtered.where("is_hit").drop(*DOCUMENT_KEY, "is_hit", "is_first"),
    )
