"""Document scoring with a GRU language model trained on the full corpus.

A text is tokenized into words, with A-Z lowercased, followed by an end-of-document token. All
training tokens are counted and used for training: model replicas are trained in parallel on corpus
shards, and Spark averages their weights. The token count table stays distributed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import iter_chunks, flatten_bytes, map_batches
from macrotide.llm.gru import Weights
from macrotide.llm.lm_network import BpttTrainer, init_weights, log_likelihoods
from macrotide.llm.lm_vocabulary import (
    CHUNK_BYTES,
    ENCODED_SCHEMA,
    Vocabulary,
    count_tokens,
)
from macrotide.scratch import materialize


@dataclass(frozen=True)
class ModelConfig:
    """Network dimensions and training task sizes.

    The model has ``classes`` classes (an even number) of ``classes`` symbols each; half of the
    symbols represent single tokens. Backpropagation is truncated to ``window`` tokens. Counts for
    the top ``listed_tokens`` tokens are looked up within each task, and the rest through a join.
    Each replica trains on ``shard_tokens`` tokens, after a shared warm-up on ``warm_up_tokens``
    tokens that keeps the replicas similar enough to be averaged.
    """

    units: int = 16
    classes: int = 32
    window: int = 16
    listed_tokens: int = 1 << 18
    shard_tokens: int = 4_000_000
    warm_up_tokens: int = 1_000_000


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
            passthrough = {name: chunk[name] for name in ("doc_id", "held_out")}
            yield pa.record_batch(passthrough | vocabulary.encode(chunk["text"]))

    encoded = map_batches(
        texts, encode_batches, f"doc_id long, held_out boolean, {ENCODED_SCHEMA}"
    )
    return encoded.withColumn("row", F.monotonically_increasing_id())


def _train_epoch(
    df: DataFrame,
    n_tokens: int,
    initial_weights: Weights,
    end_symbol: int,
    config: ModelConfig,
) -> Weights:
    """Train one epoch on ``df`` (about ``n_tokens`` tokens) and average the shards' weights."""
    n_shards = math.ceil(n_tokens / config.shard_tokens)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = BpttTrainer(
            initial_weights, end_symbol, config.window, n_tokens / n_shards
        )
        for chunk in iter_chunks(batches, "symbols", CHUNK_BYTES):
            trainer.learn(flatten_bytes(chunk["symbols"])[0].view("<u2"))
        if trainer.seen:
            flat_weights = np.concatenate(
                [values.ravel() for values in trainer.weights.values()]
            )
            yield pa.record_batch({"seen": [trainer.seen], "weights": [flat_weights]})

    shuffled = df.repartition(n_shards, "draw").sortWithinPartitions("draw")
    replicas = map_batches(shuffled, train_shard, "seen long, weights array<float>")
    exploded = replicas.select("seen", F.posexplode("weights").alias("place", "value"))
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("seen")) / F.sum("seen")
    averaged = (
        exploded.groupBy("place")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("place")
    )
    if not len(averaged):
        return initial_weights
    split_indices = np.cumsum([values.size for values in initial_weights.values()])
    parts = np.split(averaged["value"].to_numpy().astype(np.float32), split_indices)
    return {
        name: part.reshape(initial_weights[name].shape)
        for name, part in zip(initial_weights, parts)
    }


def _fit(
    train_df: DataFrame, n_tokens: int, vocabulary: Vocabulary, config: ModelConfig
) -> Weights:
    weights = init_weights(vocabulary.masses, config.units)
    if not n_tokens:
        return weights
    examples = train_df.select("symbols", F.xxhash64("doc_id", "symbols").alias("draw"))
    warm_up_sample = examples.where(
        F.pmod("draw", F.lit(n_tokens)) < config.warm_up_tokens
    )
    weights = _train_epoch(
        warm_up_sample,
        min(n_tokens, config.warm_up_tokens),
        weights,
        vocabulary.end,
        config,
    )
    return _train_epoch(examples, n_tokens, weights, vocabulary.end, config)


def _run_inference(encoded: DataFrame, weights: Weights) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "symbols", CHUNK_BYTES):
            data, offsets = flatten_bytes(chunk["symbols"])
            log_probs = log_likelihoods(
                weights, data.view("<u2"), np.diff(offsets) // 2
            )
            log10_probs = pa.array(log_probs / math.log(10))
            yield chunk.drop_columns("symbols").append_column(
                "log_symbols", log10_probs
            )

    output_template = encoded.drop("symbols").withColumn("log_symbols", F.lit(0.0))
    return map_batches(encoded, score_batches, output_template.schema)


def _lookup_unlisted_counts(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Aggregate the training counts of each row's unlisted tokens.

    The count table grows with the corpus, so this uses a sort-merge join. Frequent tokens are
    looked up during encoding and never reach the join.
    """
    tokens = encoded.select("row", F.explode("unlisted").alias("token"))
    with_counts = tokens.join(counts.drop("group").hint("merge"), "token")
    return with_counts.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more_counts"),
    )


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Train on the ``text`` of the rows where ``held_out`` is not true, then score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the text's log10 probability under the model) and ``base_score``
    (the same under an add-one smoothed unigram model). Duplicates are not removed: every input row
    is counted and produces one output row. A null text or one without words consists of just the
    end-of-document token. Without training data, the symbol distribution is roughly uniform.
    """
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = documents.select(
        F.col("doc_id").cast("long"), is_held_out.alias("held_out"), "text"
    )
    n_groups = config.classes**2 // 2
    counts = materialize(count_tokens(texts.where(~F.col("held_out")), n_groups))
    n_train_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    vocabulary = Vocabulary.from_counts(counts, n_groups, config.listed_tokens)
    encoded = materialize(_encode(texts, vocabulary))
    weights = _fit(
        encoded.where(~F.col("held_out")), n_train_tokens, vocabulary, config
    )

    scored = _run_inference(encoded.drop("unlisted"), weights)
    log_counts = F.col("log_counts") + F.coalesce("more_counts", F.lit(0.0))
    return scored.join(_lookup_unlisted_counts(encoded, counts), "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts - F.col("n_tokens") * math.log10(n_train_tokens + n_distinct + 1)
        ).alias("base_score"),
        (F.col("log_symbols") + log_counts - F.col("log_masses")).alias("score"),
    )
