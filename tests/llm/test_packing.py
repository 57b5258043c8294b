"""Test tokenization against the reference tokenizer and packing against its specification."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macrotide.llm import tokenizing
from macrotide.llm.packing import OpenSequences, assemble_sequences, pack_pieces
from macrotide.llm.queries import packed_pieces
from macrotide.llm.tokenizing import (
    CachingTokenizer,
    get_default_tokenizer_path,
    tokenize_into_pieces,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    invented_words,
    load_texts,
)


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return load_reference_encoder(get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return CachingTokenizer(Path(get_default_tokenizer_path()).read_text())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@given(st.lists(st.text("ab's 1.é\n\t  \u0085 　\x1c日🙂"), min_size=1))
def test_cached_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_full_cache_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 0)
    texts = [*EDGE_CASE_TEXTS, " ".join(invented_words(0, 500))]
    assert (
        encode_texts(encoder, texts)
        == encode_texts(encoder, texts)
        == list(map(ids_of, texts))
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = list(map(load_reference_encoder(path), EDGE_CASE_TEXTS))
    assert (
        encode_texts(CachingTokenizer(Path(path).read_text()), EDGE_CASE_TEXTS)
        == expected
    )


@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimizes_sum_of_squares(lengths):
    sequences, gaps = OpenSequences(12), []

    def placement_cost(target, length):
        gap_counts = Counter(
            gap - length * (index == target) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap), gaps[target]

    for length in lengths:
        chosen, offset = sequences.place(length)
        candidates = [index for index, gap in enumerate(gaps) if gap >= length]
        if candidates:
            assert placement_cost(chosen, length) == min(
                placement_cost(i, length) for i in candidates
            )
        else:
            assert chosen == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[chosen]
        gaps[chosen] -= length


def test_packed_sequences_round_trip_to_documents(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        " ".join(invented_words(1, 3000)),
    ]
    pieces_df = tokenize_into_pieces(make_documents_df(spark, texts), capacity=16)
    packed_df = pack_pieces(pieces_df, capacity=16, shard_pieces=5)
    restored = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.length <= 16
        parts = np.split(ids, [piece.offset for piece in sequence.pieces[1:]])
        for piece, part in zip(sequence.pieces, parts):
            assert piece.piece == 0 or len(part) == 16
            restored[piece.doc_id][piece.piece] = part.tolist()
    for doc_id, text in enumerate(texts):
        restored_ids = [
            token for _, part in sorted(restored[doc_id].items()) for token in part
        ]
        assert restored_ids == [*ids_of(text), 0]
    repacked_df = pack_pieces(packed_df.repartition(5), capacity=16, shard_pieces=5)
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_packs_documents_with_null_and_duplicate_ids(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, ["a", "a", None, "b"], [1, 1, None, None])
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df), "sequence_id", "offset", "doc_id", "length"
    ) == [
        (0, 0, None, 2),
        (0, 2, 1, 2),
        (0, 4, 1, 2),
        (0, 6, None, 1),
    ]


def test_report_has_correct_checksums_and_minimal_padding(
    spark, larger_sample_dir, ids_of
):
    ids_by_doc = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in load_texts(spark, larger_sample_dir).items()
    }
    pieces = packed_pieces(spark, larger_sample_dir).collect()
    for piece in pieces:
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_ids, "<u4").tobytes())
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        len({piece.sequence_id for piece in pieces}) <= 1.005 * total_tokens / 2048 + 1
    )
