"""Text scoring with a causal self-attention model trained on the input corpus.

Texts are tokenized once into a table of subword IDs and hash-partitioned into buckets (the ``lot``
column). Each training round reads a subset of the buckets: every task trains a replica of the
current model on its own partition, and the weights are then averaged (local SGD). All training
tokens are used. Rows are assigned by hash, so the model is independent of the input partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lettermend.llm.attention import ModelConfig, Network, Vocabulary
from lettermend.llm.support.arrays import from_blobs, to_blobs
from lettermend.llm.support.sampling import draw
from lettermend.llm.support.subwords import Subwords
from lettermend.llm.support.workers import (
    make_column_udf,
    named,
    sum_vectors,
    sanitize_text,
)
from lettermend.llm.unigram import MAX_BROADCAST_WORDS, Unigram
from lettermend.sources.scratch import materialize

_NUM_TRAINING_BUCKETS = 16
# Average weights in fixed point so that the model does not depend on summation order.
_FIXED_POINT_SCALE = 2.0**40
_WEIGHTS_PER_ROW = 32


@dataclass(frozen=True)
class TrainingSchedule:
    """Distributed training settings. A corpus smaller than ``min_tokens`` gets multiple epochs."""

    learning_rate: float = 0.04
    tokens_per_copy: int = 1_000_000
    min_tokens: int = 3_000_000
    max_epochs: int = 4
    tokens_per_weight: int = 16
    max_copies: int = 4096

    def copies(self, num_tokens: int, num_weights: int) -> int:
        """Return the number of model replicas (one per task) for a round.

        Partitions are sized so that each task reads far more data than the weights it returns.
        """
        tokens_per_replica = max(
            self.tokens_per_copy, self.tokens_per_weight * num_weights
        )
        return min(self.max_copies, math.ceil(num_tokens / tokens_per_replica))

    def rounds(self, num_tokens: int) -> list[range]:
        """Return the bucket IDs for each round.

        Larger corpora get more rounds per epoch, up to one per bucket.
        """
        if not num_tokens:
            return []
        rounds_per_epoch = min(
            _NUM_TRAINING_BUCKETS,
            math.ceil(math.sqrt(num_tokens / self.tokens_per_copy)),
        )
        epochs = min(self.max_epochs, math.ceil(self.min_tokens / num_tokens))
        return [
            range(i, _NUM_TRAINING_BUCKETS, rounds_per_epoch)
            for i in range(rounds_per_epoch)
        ] * epochs


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_path: str | None = None,
    architecture: ModelConfig = ModelConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Train on the documents where ``learn_from`` is true, then score every document in full.

    Returns one row per input row: ``doc_id``, ``learned``, the unigram baseline
    (``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``), and the attention model's
    ``score``, ``n_subwords`` and ``perplexity``. Both scores are log10 probabilities of the
    ASCII-lowercased text followed by an end-of-sequence (EOS) token.

    Null text is treated as empty and scored as EOS alone. A null ``learn_from`` is treated as
    false. IDs are passed through and may be null or duplicated; rows are not deduplicated for
    training or scoring. Long texts span multiple context windows. If there is no training data,
    the untrained model is used. Empty input returns no rows.
    """
    spark = docs.sparkSession
    subwords = Subwords.load(tokenizer_path)
    corpus_df = docs.select(
        named(id_column).alias("doc_id"),
        sanitize_text(named(text_column)).alias("text"),
        learn_from.eqNullSafe(True).alias("learned"),
    )
    baseline = Unigram.fit(corpus_df)
    tokenize_udf = make_column_udf(spark, partial(_tokenize, subwords), "binary")
    bucket = F.when(
        F.col("learned"), F.pmod(F.hash("doc_id", "text"), F.lit(_NUM_TRAINING_BUCKETS))
    ).otherwise(-1)
    encoded_df = corpus_df.select(
        "doc_id",
        "learned",
        baseline.tally(F.col("text"), broadcast_words).alias("tally"),
        tokenize_udf("text").alias("ids"),
        bucket.alias("lot"),
    ).select(
        F.monotonically_increasing_id().alias("row"),
        (F.length("ids") / subwords.dtype.itemsize + 1)
        .cast("long")
        .alias("n_subwords"),
        "*",
    )
    encoded_df = materialize(encoded_df, "lot")
    # Each write task produced one small file per bucket. Starting a Python task costs more than
    # opening a file, so coalesce to roughly the number of write tasks.
    num_writers = math.ceil(len(encoded_df.inputFiles()) / (_NUM_TRAINING_BUCKETS + 1))
    encoded_df = encoded_df.coalesce(
        max(num_writers, spark.sparkContext.defaultParallelism)
    )

    network = train(encoded_df.filter("lot >= 0"), subwords, architecture, schedule)
    score_udf = make_column_udf(
        spark, partial(_score, network, subwords.dtype), "double"
    )
    scored_df = baseline.complete(
        encoded_df.withColumn("score", score_udf("ids")), encoded_df
    )
    return scored_df.selectExpr(
        *("doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score"),
        *("score", "n_subwords", "pow(10, -score / n_subwords) AS perplexity"),
    )


def train(
    encoded_df: DataFrame,
    subwords: Subwords,
    architecture: ModelConfig,
    schedule: TrainingSchedule,
) -> Network:
    """Train a network on all rows. Requires ``doc_id``, ``ids``, ``n_subwords`` and ``lot``."""
    bucket_stats = (
        encoded_df.groupBy("lot").agg(F.sum("n_subwords"), F.count("*")).collect()
    )
    tokens_by_bucket = {bucket: num_tokens for bucket, num_tokens, _ in bucket_stats}
    count_fn = partial(_count_token_ids, subwords.size, subwords.dtype)
    id_counts = sum_vectors(encoded_df.select("ids"), count_fn, subwords.size)
    vocabulary = Vocabulary.of(
        id_counts, texts=sum(num_docs for *_, num_docs in bucket_stats)
    )
    network = Network.untrained(architecture, vocabulary)

    rounds = schedule.rounds(sum(tokens_by_bucket.values()))
    for round_idx, buckets in enumerate(rounds):
        if round_tokens := sum(tokens_by_bucket.get(bucket, 0) for bucket in buckets):
            num_replicas = schedule.copies(round_tokens, len(network.weights))
            shuffle_key = draw("doc_id", "ids")
            round_df = (
                encoded_df.filter(F.col("lot").isin(*buckets))
                .repartitionById(num_replicas, (shuffle_key * num_replicas).cast("int"))
                .sortWithinPartitions(shuffle_key)
            )
            learning_rate = schedule.learning_rate * (1 - round_idx / len(rounds))
            train_fn = partial(
                _train_partition, network, subwords.dtype, learning_rate, round_tokens
            )
            weighted_sum = sum_vectors(
                round_df.select("ids"), train_fn, len(network.weights), _WEIGHTS_PER_ROW
            )
            network = replace(
                network, weights=(weighted_sum / _FIXED_POINT_SCALE).astype(np.float32)
            )
    return network


def _count_token_ids(
    size: int, dtype: np.dtype, slices: Iterable[pa.Array]
) -> np.ndarray:
    counts = (
        np.bincount(from_blobs(blobs, dtype)[0], minlength=size) for blobs in slices
    )
    return sum(counts, np.zeros(size, np.int64))


def _train_partition(
    network: Network,
    dtype: np.dtype,
    rate: float,
    round_tokens: int,
    slices: Iterable[pa.Array],
) -> np.ndarray:
    """Train on one partition and return the updated weights in fixed point.

    Weights are scaled by the partition's fraction of ``round_tokens``, so summing across
    partitions gives a weighted average.
    """
    num_tokens = 0

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nonlocal num_tokens
        for blobs in slices:
            ids, offsets = from_blobs(blobs, dtype)
            num_tokens += len(ids) + len(blobs)
            yield ids, offsets

    weights = network.trained(iter_batches(), rate).weights.astype(np.float64)
    return (weights * (num_tokens / round_tokens * _FIXED_POINT_SCALE)).astype(np.int64)


def _tokenize(subwords: Subwords, texts: pa.Array) -> pa.Array:
    return to_blobs(*subwords.encode(pc.ascii_lower(texts)))


def _score(network: Network, dtype: np.dtype, blobs: pa.Array) -> pa.Array:
    return pa.array(network.log10_probabilities(*from_blobs(blobs, dtype)))
