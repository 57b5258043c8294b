"""Tokenization of documents into pieces that fit within a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from macrotide.llm.batches import (
    build_binary_array,
    iter_chunks,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sorted_distinct,
)

_CHUNK_BYTES = 3 << 20
_CACHED_WORDS = 1_500_000
_TEXTS_PER_CALL, _WORDS_PER_TEXT = 64, 64
_SPACE, _DELETE = 0x20, 0x7F


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _splits_at_spaces(definition: dict) -> bool:
    """Check that tokens reproduce the input bytes and never join a word to the following space."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
    )


class CachingTokenizer:
    """A tokenizer with a bounded per-word cache, since most words recur.

    Produces the same ids as tokenizing each text whole. Special token strings in the input are
    encoded as plain text, so a document cannot inject a separator.
    """

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = _splits_at_spaces(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_lists = pa.list_(
            pa.uint16() if len(self._token_bytes) <= 2**16 else pa.uint32()
        )
        # Cache of (words, token ids), with one entry for the words first seen in each chunk.
        self._remembered: list[tuple[pa.Array, pa.Array]] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        split_points = sorted_distinct(
            np.concatenate([offsets, self._word_starts(data)])
        )
        segments = build_binary_array(data, split_points).view(pa.string())
        ids = self._recall(segments) if self._by_word else self._tokenize(segments)
        token_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            token_offsets[np.searchsorted(split_points, offsets)],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Find the spaces next to a visible ASCII character, where a token always starts."""
        is_visible = (data > _SPACE) & (data < _DELETE)
        is_boundary = (
            (data[1:-1] == _SPACE) & (is_visible[:-2] | is_visible[2:]) & self._by_word
        )
        return np.flatnonzero(is_boundary) + 1

    def _recall(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        cached_words = pa.chunked_array(
            [entry_words for entry_words, _ in self._remembered], pa.string()
        )
        # Build the hash table on the chunk's vocabulary, which is the smaller side.
        vocab_idx = (
            pc.index_in(cached_words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        entry_ends = np.cumsum(
            [len(entry_words) for entry_words, _ in self._remembered], dtype=np.int64
        )
        entry_hits = zip(self._remembered, np.split(vocab_idx >= 0, entry_ends))
        ids = [entry_ids.filter(is_hit) for (_, entry_ids), is_hit in entry_hits]

        miss_idx = np.delete(
            np.arange(len(encoded.dictionary)), vocab_idx[vocab_idx >= 0]
        )
        new_words = encoded.dictionary.take(miss_idx)
        ids.append(self._tokenize_words(new_words))
        if len(cached_words) < _CACHED_WORDS and len(new_words):
            self._remembered.append((new_words, ids[-1]))
        vocab_order = np.argsort(np.concatenate([vocab_idx[vocab_idx >= 0], miss_idx]))
        return pa.concat_arrays(ids).take(vocab_order).take(encoded.indices)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words in concatenated groups, since per-text overhead costs as much as a word."""
        data, offsets = flatten_bytes(words)
        is_joinable = np.isin(offsets, self._word_starts(data))
        is_joinable[::_WORDS_PER_TEXT] = False
        ids = self._tokenize(
            build_binary_array(data, offsets[~is_joinable]).view(pa.string())
        ).flatten()
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        id_arrays = [pa.array([], self._id_lists)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self._id_lists)
            )
        return pa.concat_arrays(id_arrays)


def _cut(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = lengths_to_segment_ids(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": build_binary_array(ids, lengths_to_offsets(end - start)),
        }
    )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only the first piece of a
    document can be shorter than ``capacity``. A null or empty text yields just ``end_id``. Each row
    is treated as a separate document, even if its id is null or duplicated.
    """
    definition = Path(tokenizer_file or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingTokenizer(
                broadcast_state.value["definition"]
            )
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            ids, offsets = broadcast_state.value["encoder"].encode(chunk["text"])
            ids_with_eos = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            yield _cut(chunk["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(texts, tokenize, schema)
