"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. Every stage except the last preserves its input columns.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.decontamination import drop_contaminated
from macrotide.llm.near_duplicates import drop_near_duplicates
from macrotide.llm.packing import assemble_sequences, pack_pieces
from macrotide.llm.queries import build_toxicity_model
from macrotide.llm.sentence_dedup import remove_repeated_spans
from macrotide.llm.tables import read_documents, read_table
from macrotide.llm.tokenizing import tokenize_into_pieces
from macrotide.llm.toxicity import drop_toxic
from macrotide.scratch import CheckpointSlot, scope
from macrotide.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle overlap, keeping the lowest id."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate sentence spans, keeping the first occurrence, and update ``n_chars``."""
    deduplicated_df = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    length = F.coalesce(F.length("text"), "n_chars")
    return deduplicated_df.withColumn(
        "n_chars", length.cast(docs.schema["n_chars"].dataType)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token ids a position in a 2,048-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, checkpointing after each stage."""
    docs = read_documents(spark, sf_dir)
    checkpoint = CheckpointSlot()
    for _, stage in STAGES:
        with scope():
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run all stages on a data folder and write the training sequences as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args(arguments)
    assemble_sequences(run(build_session("corpus"), options.data)).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
