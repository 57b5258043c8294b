"""Small test corpora and helpers. All texts are synthetic."""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Same text twice.",
    "Same text twice.",
    "ÉCOLE École İstanbul ΟΔΟΣ K 日本語 🙂 ok",
    "a   b 　 é é\n\n it's  'll \x00 \x0b<|endoftext|> end ",
    "123 ... 456",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row words position gram text_hash spans score node digest document held_out n_words "
    "sequence_id offset length ids label count bucket kept _salt"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Create a documents DataFrame that includes ``CONFLICTING_COLUMNS``; ids default to 0..n-1."""
    rows = list(zip(ids or range(len(texts)), texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def invented_words(seed: int, count: int) -> list[str]:
    """Generate random lowercase words that are very unlikely to repeat."""
    rng = Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def tokenize_on_whitespace(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def plain_words(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace and punctuation."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def load_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> dict[int, str]:
    """Load the texts of a sample table, keyed by id."""
    return {
        row[0]: row.text
        for row in spark.read.parquet(f"{data_dir}/{table_name}.parquet").collect()
    }
