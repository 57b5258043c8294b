"""End-to-end tests of the five pipeline stages on a sample with injected test documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from macrotide.llm.tables import read_table
from macrotide.llm.tokenizing import get_default_tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    invented_words,
    load_texts,
)


def generate_prose(seed, num_sentences):
    words = invented_words(seed, 10 * num_sentences)
    return " ".join(
        " ".join(words[i::num_sentences]).capitalize() + "."
        for i in range(num_sentences)
    )


@pytest.fixture
def planted(spark, larger_sample_dir):
    """Map document IDs to (input text, expected output). The toxic text is synthetic test data."""
    benchmark_text = max(
        load_texts(spark, larger_sample_dir, "benchmark").values(), key=len
    )
    original = generate_prose(1, 30)
    passage = generate_prose(2, 6)
    return {
        -9: (f"{generate_prose(3, 5)} You stupid worthless idiot.", None),
        -8: (original, original),
        -7: (f"{original} One more.", None),
        -6: (
            f"{generate_prose(4, 20)} {passage}",
            f"{generate_prose(4, 20)} {passage}",
        ),
        -5: (f"{passage} {generate_prose(5, 80)}", generate_prose(5, 80)),
        -4: (f"{generate_prose(6, 9)} {benchmark_text}", None),
        -3: (None, ""),
    }


def test_pipeline_applies_every_stage(spark, larger_sample_dir, tmp_path, planted):
    injected_df = make_documents_df(
        spark, [text for text, _ in planted.values()], list(planted)
    )
    documents_df = read_table(spark, larger_sample_dir, "documents").unionByName(
        injected_df, True
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        read_table(spark, larger_sample_dir, name).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    pieces, ids_by_doc = {}, {}
    for sequence in spark.read.parquet(str(tmp_path / "sequences")).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), [p.offset for p in sequence.pieces]
        )
        pieces |= {
            (p.doc_id, p.piece): part for p, part in zip(sequence.pieces, parts[1:])
        }
    for doc_id, piece in sorted(pieces):
        ids_by_doc.setdefault(doc_id, []).extend(pieces[doc_id, piece].tolist())
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    actual = {
        key: tokenizer.decode(ids_by_doc[key][:-1]) if key in ids_by_doc else None
        for key in planted
    }
    assert actual == {key: expected for key, (_, expected) in planted.items()}
    assert len(ids_by_doc) > 0.7 * documents_df.count()


def test_passage_removal_preserves_columns_and_updates_n_chars(spark, sample_dir):
    documents_df = make_documents_df(
        spark, [generate_prose(1, 4), f"{generate_prose(1, 4)} Rest.", None]
    )
    result_df = corpus_pipeline.remove_repeated_passages(
        spark, documents_df.withColumn("n_chars", F.length("text")), sample_dir
    )
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_chars"]
    assert collect_sorted_rows(result_df, "doc_id", "n_chars") == [
        (0, len(generate_prose(1, 4))),
        (1, 5),
        (2, None),
    ]
