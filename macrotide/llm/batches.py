"""Vectorized array helpers for tasks that process Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20

# 2**64 divided by the golden ratio: the increment of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow``, setting the session's batch size limit to 1 MiB if it is unset.

    By default a batch holds 10,000 texts, and both the JVM and the worker keep several copies.
    """
    if df.sparkSession.conf.get(_BATCH_LIMIT, None) is None:
        df.sparkSession.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of rows. Empty segments sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def sorted_distinct(keys: np.ndarray) -> np.ndarray:
    """Sort and deduplicate integers. Sorting is several times faster here than hashing."""
    keys = np.sort(keys)
    return np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between adjacent ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, row_bytes: int = 512
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in chunks holding about ``max_bytes`` of ``column``.

    Values are never split, so a chunk's size can be off by up to one value. Each row adds
    ``row_bytes`` of overhead, which also bounds the number of rows per chunk.
    """

    def iter_chunk_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_bytes
            offsets = bytes_seen + lengths_to_offsets(sizes)
            chunk_ids, starts = np.unique(offsets[:-1] // max_bytes, return_index=True)
            for chunk_id, (start, end) in zip(
                chunk_ids, pairwise([*starts, batch.num_rows])
            ):
                yield chunk_id, batch.slice(start, end - start)
            bytes_seen = offsets[-1]

    for _, slices in groupby(iter_chunk_slices(), key=itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])
        # Arrow's pool would otherwise retain the chunk's memory, where NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
    # The Python worker outlives its task, so release NumPy's unused memory while the JVM runs.
    pa.system_memory_pool().release_unused()


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value, processing it in 8-byte blocks."""
    data, offsets = flatten_bytes(values)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)
    block_counts = np.maximum((lengths + 7) // 8, 1)
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = uint64_view[np.repeat(offsets[:-1], block_counts) + block_offsets]
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return sum_segments(
        splitmix64(splitmix64(blocks) + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
        block_counts,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, with A-Z lowercased, and the word count of each text.

    Words are separated by ASCII whitespace: space and the characters from tab to carriage return.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def mask_non_letters(texts: pa.Array, keep_digits: bool = False) -> pa.Array:
    """Replace each non-letter ASCII character with a space. Nulls become empty strings."""
    is_allowed = str.isalnum if keep_digits else str.isalpha
    table = bytes(
        byte if byte > 127 or is_allowed(chr(byte)) else ord(" ") for byte in range(256)
    )
    data, offsets = flatten_bytes(texts)
    masked = np.frombuffer(data.tobytes().translate(table), np.uint8)
    return build_binary_array(masked, offsets).view(pa.string())


def hash_char_ngrams(
    values: pa.Array, ngram_sizes: Sequence[int], hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of each value after padding it with a space on both sides.

    Returns two uint32 arrays in input order: the index of each n-gram's source value, and its
    hash of ``hash_bits`` bits.
    """
    data, offsets = flatten_bytes(values)
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" "))
    lengths = np.diff(offsets) + 2
    ngram_hashes = np.empty((len(data), len(ngram_sizes)), np.uint32)
    in_bounds = np.ones(ngram_hashes.shape, bool)
    hashes = np.ones(len(data), np.uint32)
    for size in range(1, max(ngram_sizes) + 1):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(data, 1 - size)
        ) * _HASH_MULTIPLIER
        if size in ngram_sizes:
            tail_lengths = np.minimum(lengths, size - 1)
            in_bounds[
                concat_ranges(np.cumsum(lengths) - tail_lengths, tail_lengths),
                ngram_sizes.index(size),
            ] = False
            ngram_hashes[:, ngram_sizes.index(size)] = hashes >> (32 - hash_bits)
    counts = sum(np.maximum(lengths - size + 1, 0) for size in ngram_sizes)
    return (
        np.repeat(np.arange(len(values), dtype=np.uint32), counts),
        ngram_hashes[in_bounds],
    )
