"""Nearest-centroid language identification.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language to cover different scripts, topics and styles. A text
is assigned the language of the centroid with the highest cosine similarity.

Even text in an unseen language has a nearest centroid, so low-similarity predictions are rejected.
Short texts score low against every centroid simply because they contain few n-grams, so the
threshold scales with the similarity expected of training texts of the same size.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lettermend.llm.support.arrays import (
    from_blobs,
    compute_histograms,
    offsets_to_segment_ids,
    rows_to_blobs,
    to_blobs,
    to_structs,
)
from lettermend.llm.support.sampling import draw, sample_per_label
from lettermend.llm.support.words import hash_char_ngrams
from lettermend.llm.support.workers import (
    make_column_udf,
    map_groups,
    named,
    sum_vectors,
    sanitize_text,
)

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
MAX_LANGUAGES = 500

_HASH_BITS = 13
_DIMENSIONS = 1 << _HASH_BITS
_CLUSTERING_ROUNDS = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, clustering and rejection settings.

    ``rows_per_language`` caps the clustering sample; document frequencies use all rows. A text is
    rejected if its cosine similarity is below ``rejection_ratio`` times that expected for its size.
    """

    rows_per_language: int = 1000
    centroids_per_language: int = 4
    rejection_ratio: float = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Fitted IDF weights, plus the language, vector and ``spread`` of each centroid.

    For a text in a centroid's language with ``n`` distinct n-grams, the expected cosine similarity
    is ``(spread[0] + spread[1] / n) ** -0.5``.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    spread: np.ndarray
    rejection_ratio: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_column: str = "text",
        language_column: str = "lang",
        training: TrainingConfig = TrainingConfig(),
    ) -> "LanguageModel":
        """Fit up to ``MAX_LANGUAGES`` languages on labelled rows whose text contains a letter.

        Texts are deduplicated for clustering so that duplicates cannot dominate the centroids.
        """
        labelled_df = docs.select(
            sanitize_text(named(text_column)).alias("text"),
            named(language_column).cast("string").alias("label"),
        ).filter(r"isnotnull(label) AND text RLIKE '\\p{L}'")
        label_counts_df = labelled_df.groupBy("label").agg(
            F.approx_count_distinct("text", 0.01), F.count("*")
        )
        label_counts = label_counts_df.take(MAX_LANGUAGES + 1)
        if len(label_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"{language_column} holds more than {MAX_LANGUAGES} languages"
            )
        if not label_counts:
            zeros = np.zeros((1, _DIMENSIONS), np.float32)
            return cls(
                zeros[0], [UNDETERMINED], zeros, np.ones((1, 2)), rejection_ratio=0
            )

        idf = _compute_idf(
            labelled_df, texts=sum(num_rows for *_, num_rows in label_counts)
        )
        sample_df = sample_per_label(
            labelled_df.withColumn("draw", draw("text")),
            {label: num_distinct for label, num_distinct, _ in label_counts},
            training.rows_per_language,
        )
        encode_udf = make_column_udf(
            docs.sparkSession, partial(_encode_sparse_vectors, idf), "binary"
        )
        clusters_df = map_groups(
            sample_df.select("label", "draw", encode_udf("text").alias("vector")),
            "label",
            partial(_fit_spherical_kmeans, training.centroids_per_language),
            "label string, centroid binary, spread array<double>",
        )
        table = clusters_df.toArrow().sort_by("label")
        centroids = from_blobs(table["centroid"], np.float32)[0].reshape(
            -1, _DIMENSIONS
        )
        spread = np.array(table["spread"].to_pylist())
        return cls(
            idf, table["label"].to_pylist(), centroids, spread, training.rejection_ratio
        )

    def identify(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each input row.

        ``score`` is the cosine similarity of the full text. Rejected texts still report their
        nearest language, and ties resolve alphabetically. Null texts and texts without letters are
        rejected as ``und`` with a score of 0. A model fitted on no data also predicts ``und``, but
        accepts any text containing a letter. IDs may be null or duplicated. Empty input returns
        no rows.
        """
        prediction = self._verdict(docs.sparkSession, text_column)
        predictions_df = docs.select(
            named(id_column).alias("doc_id"), prediction.alias("verdict")
        )
        return predictions_df.select("doc_id", "verdict.*")

    def accepted(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Filter out the rows that ``identify`` rejects, preserving all input columns."""
        return docs.filter(~self._verdict(docs.sparkSession, text_column)["rejected"])

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return predictions for a batch of texts, as described in ``identify``."""
        counts = _count_ngrams(texts)
        num_ngrams = np.count_nonzero(counts, axis=1)
        similarities = _to_tfidf_vectors(counts, self.idf) @ self.centroids.T
        nearest = similarities.argmax(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        score = similarities.max(axis=1).astype(np.float64).clip(0, 1) * has_letter
        expected_score = (
            self.spread[nearest, 0] + self.spread[nearest, 1] / num_ngrams
        ) ** -0.5
        return to_structs(
            lang_pred=pc.if_else(
                has_letter, pa.array(self.languages).take(nearest), UNDETERMINED
            ),
            score=score,
            rejected=~has_letter | (score < self.rejection_ratio * expected_score),
        )

    def _verdict(self, spark: SparkSession, text_column: str) -> Column:
        schema = "lang_pred string, score double, rejected boolean"
        return make_column_udf(spark, self.classify, schema)(
            sanitize_text(named(text_column))
        )


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count hashed n-grams per text after lowercasing and replacing non-letters with spaces."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r" ?[^\pL\pM ][^\pL\pM]*", " "
    )
    counts = np.zeros((len(texts), _DIMENSIONS), np.float32)
    for row_idx, hashes in hash_char_ngrams(normalized, NGRAM_SIZES, _HASH_BITS):
        compute_histograms(row_idx, hashes, into=counts)
    return counts


def _to_tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert ``counts`` to L2-normalized TF-IDF vectors in place.

    Square-root scaling prevents a repeated phrase from dominating a text.
    """
    vectors = np.sqrt(counts, out=counts)
    vectors *= idf
    return _l2_normalize(vectors)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-9)[:, None]
    return vectors


def _encode_sparse_vectors(idf: np.ndarray, texts: pa.Array) -> pa.Array:
    """Serialize each text's TF-IDF vector as sparse (index, value) pairs."""
    vectors = _to_tfidf_vectors(_count_ngrams(texts), idf)
    row_idx, col_idx = vectors.nonzero()
    pairs = np.column_stack([col_idx, vectors[row_idx, col_idx]]).astype(np.float32)
    return to_blobs(pairs.ravel(), 2 * row_idx.searchsorted(np.arange(len(texts) + 1)))


def _decode_sparse_vectors(blobs: pa.ChunkedArray) -> np.ndarray:
    pairs, offsets = from_blobs(blobs, np.float32)
    vectors = np.zeros((len(blobs), _DIMENSIONS), np.float32)
    vectors[offsets_to_segment_ids(offsets // 2), pairs[::2].astype(int)] = pairs[1::2]
    return vectors


def _count_document_frequencies(slices: Iterable[pa.Array]) -> np.ndarray:
    batch_doc_freqs = (
        np.count_nonzero(_count_ngrams(texts), axis=0) for texts in slices
    )
    return sum(batch_doc_freqs, np.zeros(_DIMENSIONS, np.int64))


def _compute_idf(labelled_df: DataFrame, texts: int) -> np.ndarray:
    """Compute smoothed IDF weights for a corpus of ``texts`` documents.

    Adding 0.1 to each relative document frequency avoids overweighting names and codes.
    Whitespace-only n-grams get zero weight, since they would make all languages look similar.
    """
    doc_freqs = sum_vectors(
        labelled_df.select("text"), _count_document_frequencies, _DIMENSIONS
    )
    has_letter = _count_ngrams(pa.array([""]))[0] == 0
    return np.log1p(has_letter / (doc_freqs / texts + 0.1)).astype(np.float32)


def _fit_spherical_kmeans(wanted: int, sample: pa.Table) -> pa.Table:
    """Fit up to ``wanted`` centroids for one language, starting from balanced random clusters."""
    vectors = _decode_sparse_vectors(sample.sort_by("draw")["vector"])
    cluster_ids = np.arange(len(vectors)) % wanted
    for _ in range(_CLUSTERING_ROUNDS):
        centroids = _l2_normalize(
            (cluster_ids == np.unique(cluster_ids)[:, None]).astype("f") @ vectors
        )
        cluster_ids = (vectors @ centroids.T).argmax(axis=1)
    return pa.table(
        {
            "label": sample["label"][: len(centroids)],
            "centroid": rows_to_blobs(centroids),
            "spread": [_fit_similarity_curve(vectors)] * len(centroids),
        }
    )


def _fit_similarity_curve(vectors: np.ndarray) -> list[float]:
    """Return the intercept and slope of 1 / cosine^2 against 1 / distinct n-gram count.

    The slope is estimated from the medians of the long and short texts. Similarity is measured
    against the leave-one-out mean to avoid underestimating the spread of a small sample.
    """
    total = vectors.sum(axis=0)
    dots = vectors @ total
    similarities = (dots - 1) / np.sqrt((total @ total - 2 * dots + 1).clip(min=1e-3))
    x = 1 / np.count_nonzero(vectors, axis=1)
    y = similarities.clip(0.1, 1) ** -2
    is_long = x <= np.median(x)
    is_short = x >= np.median(x)
    dx = np.median(x[is_short]) - np.median(x[is_long])
    slope = max(0, np.median(y[is_short]) - np.median(y[is_long])) / dx if dx else 0
    return [max(1.0, float(np.median(y - slope * x))), float(slope)]
