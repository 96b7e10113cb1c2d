"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams, which feeds a linear
softmax layer. The embeddings and the layer are trained jointly. A misspelled insult shares most of
its n-grams with the correct spelling, so it is detected even if it never appeared in training.

A few words can make a long text toxic, and the remaining n-grams would only add noise. Only the
n-grams most associated with toxic texts therefore get an embedding; the rest map to zero vectors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.llm.support.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    count_pairs,
    concat_ranges,
    segment_sums,
    to_lists,
    to_structs,
)
from lettermend.llm.support.learning import Adam, softmax
from lettermend.llm.support.sampling import draw, sample_rows
from lettermend.llm.support.words import hash_char_ngrams, tokenize_normalized_words
from lettermend.llm.support.workers import (
    iter_batch_slices,
    make_column_udf,
    map_batches,
    named,
    sanitize_text,
)
from lettermend.sources.scratch import materialize

NGRAM_SIZES = (3, 4, 5, 6)

_HASH_BITS = 22
# Pseudo-count added to each text's word count when averaging, to stabilize very short texts.
_NEUTRAL_WORDS = 20
# Scale up the means so that embeddings of typical magnitude can detect a few words in a hundred.
_MEAN_SCALE = 30
# Count n-grams for this many texts at a time, since each word expands to dozens of n-grams.
_TEXT_BATCH_SIZE = 64


@dataclass(frozen=True)
class Training:
    """Hyperparameters. ``max_rows`` caps the labeled sample, and ``ngrams`` the embedding count.

    If ``balanced`` is set, both classes are weighted equally in the loss, which improves recall on
    the rare toxic class. Otherwise, scores reflect the prevalence of toxic texts in the labels.
    """

    max_rows: int = 20_000
    ngrams: int = 4096
    dimensions: int = 8
    steps: int = 150
    learning_rate: float = 0.05
    weight_decay: float = 1e-3
    balanced: bool = True


@dataclass(frozen=True)
class NgramTable:
    """Hashes of the selected n-grams, ordered by embedding index."""

    hashes: np.ndarray

    def bags(self, texts: pa.Array) -> pa.Array:
        """Encode each text as embedding indices (``slot``) with their mean-pooling ``weight``."""
        hash_to_slot = np.full(1 << _HASH_BITS, -1, np.int32)
        hash_to_slot[self.hashes] = np.arange(len(self.hashes))
        tokens = tokenize_normalized_words(texts)
        word_ids, hashes = _hash_ngrams(tokens.vocabulary)
        slots = hash_to_slot[hashes]
        text_slot_pairs = _expand_word_values(
            offsets_to_segment_ids(tokens.offsets),
            tokens.codes,
            word_ids[slots >= 0],
            slots[slots >= 0],
        )
        text_ids, bag_slots, counts = count_pairs(*text_slot_pairs)
        weights = (
            _MEAN_SCALE * counts / (np.diff(tokens.offsets)[text_ids] + _NEUTRAL_WORDS)
        )
        entries = to_structs(slot=bag_slots, weight=weights.astype(np.float32))
        return to_lists(entries, text_ids.searchsorted(np.arange(len(texts) + 1)))


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram embeddings and a softmax layer that classify texts as harmless or toxic."""

    ngrams: NgramTable
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        training: Training = Training(),
    ) -> "ToxicityModel":
        """Train on the full text of at most ``training.max_rows`` documents labeled 0 or 1.

        Other labels, null ids and labels with no matching document are ignored. Rows are not
        deduplicated. With no labels, every text scores just below 0.5; with only one class, that
        class is always predicted.
        """
        valid_labels_df = labels.select(
            named(id_column).alias("id"),
            named(label_column).cast("int").alias("label"),
            draw(named(id_column)).alias("draw"),
        ).filter("label IN (0, 1)")
        texts_df = docs.select(
            named(id_column).alias("id"),
            sanitize_text(named(text_column)).alias("text"),
        )
        sampled_labels_df = F.broadcast(sample_rows(valid_labels_df, training.max_rows))
        examples_df = materialize(texts_df.join(sampled_labels_df, "id").drop("id"))

        ngrams = NgramTable(_select_toxic_ngrams(examples_df, training.ngrams))
        bag_udf = make_column_udf(
            docs.sparkSession, ngrams.bags, "array<struct<slot: int, weight: float>>"
        )
        features_df = examples_df.select("draw", "label", bag_udf("text").alias("bag"))
        table = features_df.orderBy("draw").limit(training.max_rows).toArrow()
        weights = _train(
            table["bag"].combine_chunks(), table["label"].to_numpy(), training
        )
        return cls(ngrams, *weights)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        slots, weights, offsets = _unpack_bags(self.ngrams.bags(texts))
        mean_embeddings = segment_sums(
            self.embeddings[slots] * weights[:, None], offsets
        )
        return pa.array(softmax(mean_embeddings @ self.output + self.bias)[:, 1])

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) for each input row.

        Texts are never truncated. Null and empty texts score the same as a text with none of the
        selected n-grams. Ids may be null or duplicated, and an empty input returns no rows.
        """
        score_udf = make_column_udf(docs.sparkSession, self.probabilities, "double")
        scored_df = docs.select(
            named(id_column).alias("doc_id"),
            score_udf(sanitize_text(named(text_column))).alias("score"),
        )
        return scored_df.selectExpr("*", "int(score >= 0.5) AS predicted")


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every character n-gram in the vocabulary."""
    word_ids, hashes = map(
        np.concatenate, zip(*hash_char_ngrams(vocabulary, NGRAM_SIZES, _HASH_BITS))
    )
    return word_ids, hashes


def _expand_word_values(
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    value_word_ids: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join (text, word) pairs with (word, value) pairs to produce (text, value) pairs."""
    values_per_word = np.bincount(value_word_ids, minlength=word_ids.max(initial=0) + 1)
    values_by_word = values[np.argsort(value_word_ids, kind="stable")]
    sizes = values_per_word[word_ids]
    return (
        np.repeat(text_ids, sizes),
        values_by_word[
            concat_ranges(sizes_to_offsets(values_per_word)[word_ids], sizes)
        ],
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency in a partition's harmless and toxic texts."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in iter_batch_slices(batches, "text"):
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            chunk = batch.slice(start, _TEXT_BATCH_SIZE)
            tokens = tokenize_normalized_words(chunk["text"])
            text_ids, word_ids, _ = count_pairs(
                offsets_to_segment_ids(tokens.offsets), tokens.codes
            )
            text_ids, hashes, _ = count_pairs(
                *_expand_word_values(
                    text_ids, word_ids, *_hash_ngrams(tokens.vocabulary)
                )
            )
            flat_indices = chunk["label"].to_numpy()[text_ids] << _HASH_BITS | hashes
            np.add.at(counts.ravel(), flat_indices, np.int32(1))
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"hash": seen, "harmless": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_toxic_ngrams(examples_df: DataFrame, max_ngrams: int) -> np.ndarray:
    """Return hashes of the top n-grams overrepresented in toxic texts, by likelihood-ratio test."""
    classes = ("harmless", "toxic")
    sum_exprs = [F.sum(name).alias(name) for name in classes]
    partial_counts_df = map_batches(
        examples_df, _count_ngrams, "hash long, harmless int, toxic int"
    )
    counts_df = materialize(partial_counts_df.groupBy("hash").agg(*sum_exprs))
    totals = counts_df.agg(*sum_exprs).first()
    if not all(totals):
        return np.zeros(0, np.int64)
    expected_rate = (F.col("harmless") + F.col("toxic")) / sum(totals)
    log_likelihood_ratio = sum(
        F.col(name) * F.zeroifnull(F.log(F.col(name) / (expected_rate * totals[name])))
        for name in classes
    )
    toxic_ngrams_df = counts_df.filter(F.col("toxic") > expected_rate * totals["toxic"])
    top_ngrams_df = toxic_ngrams_df.orderBy(log_likelihood_ratio.desc(), "hash").limit(
        max_ngrams
    )
    return top_ngrams_df.select("hash").toArrow()["hash"].to_numpy()


def _unpack_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = bags.flatten()
    slots, weights = (entries.field(name).to_numpy() for name in ("slot", "weight"))
    return slots, weights, sizes_to_offsets(bags.value_lengths().to_numpy())


def _train(bags: pa.Array, labels: np.ndarray, training: Training) -> list[np.ndarray]:
    """Fit the embeddings, output matrix and bias with full-batch Adam on cross-entropy loss."""
    slots, weights, offsets = _unpack_bags(bags)
    text_ids = offsets_to_segment_ids(offsets)
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.001, (training.ngrams, training.dimensions))
    output = rng.normal(0, 0.3, (training.dimensions, 2))
    class_sizes = np.bincount(labels, minlength=2)
    bias = np.log(class_sizes + [1.0, 0.99])
    # With no n-gram features, class balancing would push every score to 0.5.
    balanced = training.balanced and len(slots) > 0
    loss_divisor = 2 * class_sizes[labels, None] if balanced else len(labels)
    params = [embeddings, output, bias]
    optimizers = list(map(Adam, params))
    for _ in range(training.steps if len(labels) else 0):
        # Mean pooling is linear, so apply the output matrix per embedding instead of per text.
        logits = (
            segment_sums((embeddings @ output)[slots] * weights[:, None], offsets)
            + bias
        )
        d_logits = (softmax(logits) - np.eye(2)[labels]) / loss_divisor
        d_toxic = np.bincount(slots, weights * d_logits[text_ids, 1], training.ngrams)
        d_ngram_logits = np.outer(d_toxic, [-1, 1])
        gradients = (
            d_ngram_logits @ output.T + training.weight_decay * embeddings,
            embeddings.T @ d_ngram_logits + training.weight_decay * output,
            d_logits.sum(axis=0),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient, training.learning_rate)
    return params
