"""Sequence packing that places related documents in the same training sequence.

Documents are partitioned into size-bounded shards by the MinHash of their words, which colocates
similar documents. Within a shard, each context window starts with a seed document and is filled
with its unused neighbours in descending BM25 order. A document that overflows the window is split,
and its remainder seeds the next window, so only the last sequence of a shard needs padding.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.llm.bm25 import FREQUENCY_SLOTS, Bags, InvertedIndex, Statistics
from lettermend.llm.support.arrays import (
    from_blobs,
    sizes_to_offsets,
    concat_ranges,
    to_blobs,
    to_structs,
)
from lettermend.llm.support.sampling import draw
from lettermend.llm.support.subwords import Subwords
from lettermend.llm.support.workers import (
    make_column_udf,
    map_groups,
    named,
    sum_vectors,
    sanitize_text,
)

_NUM_TOPIC_BUCKETS = 1 << 16
# Per-document overhead added to the text size. This also bounds the document count per shard.
_DOCUMENT_BYTES = 512
# Number of low bits in a sequence ID for the index within the shard. The high bits hold the shard.
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = 4 << 20,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks that fill sequences.

    Returns one row per chunk: ``doc_id``; the chunk's ``start``, ``length`` and ``token_ids``
    (little-endian uint32); the document's ``doc_tokens``; and the chunk's ``sequence_id`` and
    ``offset`` within that sequence. Every token belongs to exactly one chunk.

    Null or empty text produces only ``end_id``, and long texts span multiple sequences. Ties
    between neighbours are broken by a hash of ID and text, so the output is deterministic. IDs may
    be null or duplicated, and rows are not deduplicated. Empty input returns no rows.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    corpus_df = docs.select(
        named(id_column).alias("doc_id"),
        sanitize_text(named(text_column)).alias("text"),
    )
    corpus_stats = sum_vectors(
        corpus_df.select("text"),
        _compute_corpus_stats,
        FREQUENCY_SLOTS + _NUM_TOPIC_BUCKETS + 2,
    )
    doc_freqs, topic_bytes, (num_docs, num_words) = _split_corpus_stats(corpus_stats)

    encoder = _DocumentEncoder(
        Subwords.load(tokenizer_path), sizes_to_offsets(topic_bytes)
    )
    schema = (
        "ids binary, terms binary, counts binary, topic_start long, topic_bytes long"
    )
    encode_udf = make_column_udf(docs.sparkSession, encoder, schema)
    encoded_df = corpus_df.select(
        "doc_id", draw("doc_id", "text").alias("draw"), encode_udf("text").alias("doc")
    )
    # Topic buckets occupy consecutive byte ranges, and each document hashes to a position in its
    # bucket's range. Large buckets span multiple shards.
    sharded_df = encoded_df.selectExpr(
        *("doc_id", "draw", "doc.ids", "doc.terms", "doc.counts"),
        f"floor((doc.topic_start + draw * doc.topic_bytes) / {shard_bytes}) AS shard",
    )
    bm25_stats = Statistics.of(doc_freqs, num_docs, num_words)
    return map_groups(
        sharded_df,
        "shard",
        _ShardPacker(bm25_stats, encoder.subwords.dtype, window, end_id),
        f"doc_id {corpus_df.schema['doc_id'].dataType.simpleString()}, start long, length long,"
        " token_ids binary, doc_tokens long, sequence_id long, offset long",
    )


def assemble_sequences(
    chunks_df: DataFrame, *, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Concatenate chunks into rows of ``sequence_id``, ``doc_ids``, ``length`` and ``token_ids``.

    Token IDs are padded to ``window`` unless the sequence length is a power of two.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    grouped_df = chunks_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("length")
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(padding_id.to_bytes(4, "little")))
    token_ids = F.when(F.bit_count("length") == 1, concatenated).otherwise(padded)
    return grouped_df.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        "length",
        token_ids.alias("token_ids"),
    )


def order_documents(
    lengths: list[int], score_fn: Callable[[int], np.ndarray], window: int
) -> Iterator[int]:
    """Yield document indices in greedy packing order.

    A window's seed is the document containing its first token. ``score_fn`` returns the relevance
    of every document to a given seed.
    """
    used = np.zeros(len(lengths), bool)
    window_offset, scores = 0, None
    for _ in lengths:
        doc_idx = int(scores.argmax() if window_offset else used.argmin())
        used[doc_idx] = True
        is_seed = not window_offset or window_offset + lengths[doc_idx] > window
        window_offset = (window_offset + lengths[doc_idx]) % window
        if is_seed:
            scores = np.where(used, -1, score_fn(doc_idx))
        scores[doc_idx] = -1
        yield doc_idx


def _split_corpus_stats(corpus_stats: np.ndarray) -> list[np.ndarray]:
    """Return document frequency per term slot, bytes per topic, and document and word totals."""
    return np.split(
        corpus_stats, [FREQUENCY_SLOTS, FREQUENCY_SLOTS + _NUM_TOPIC_BUCKETS]
    )


def _assign_topic_buckets(bags: Bags) -> np.ndarray:
    """Bucket documents by MinHash, which is the first term hash because terms are sorted."""
    min_hashes = np.append(bags.terms, 0)[bags.offsets[:-1]]
    return np.where(np.diff(bags.offsets) > 0, min_hashes % _NUM_TOPIC_BUCKETS, 0)


def _compute_corpus_stats(slices: Iterable[pa.Array]) -> np.ndarray:
    corpus_stats = np.zeros(FREQUENCY_SLOTS + _NUM_TOPIC_BUCKETS + 2, np.int64)
    doc_freqs, topic_bytes, totals = _split_corpus_stats(corpus_stats)
    for texts in slices:
        bags = Bags.of(texts)
        np.add.at(doc_freqs, bags.terms % FREQUENCY_SLOTS, 1)
        np.add.at(
            topic_bytes,
            _assign_topic_buckets(bags),
            np.diff(from_blobs(texts)[1]) + _DOCUMENT_BYTES,
        )
        totals += len(texts), bags.counts.sum()
    return corpus_stats


@dataclass(frozen=True)
class _DocumentEncoder:
    """Encode texts as token IDs, term counts and topic ranges to avoid shuffling raw text."""

    subwords: Subwords
    topic_offsets: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts)
        topics = _assign_topic_buckets(bags)
        return to_structs(
            ids=to_blobs(*self.subwords.encode(texts)),
            terms=to_blobs(bags.terms, bags.offsets),
            counts=to_blobs(bags.counts, bags.offsets),
            topic_start=self.topic_offsets[topics],
            topic_bytes=np.diff(self.topic_offsets)[topics],
        )


@dataclass(frozen=True)
class _ShardPacker:
    """Order a shard's documents and split the token stream at document and window boundaries."""

    statistics: Statistics
    dtype: np.dtype
    window: int
    end_id: int

    def __call__(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        terms, offsets = from_blobs(shard["terms"], np.int32)
        bags = Bags(terms, from_blobs(shard["counts"], np.int32)[0], offsets)
        ids, offsets = from_blobs(shard["ids"], self.dtype)
        ids = np.insert(ids.astype("<u4"), offsets[1:], self.end_id)
        lengths = np.diff(offsets) + 1

        index = InvertedIndex(bags, self.statistics)
        order = np.fromiter(
            order_documents(lengths.tolist(), index.scores, self.window), int
        )
        token_stream = ids[
            concat_ranges(sizes_to_offsets(lengths)[order], lengths[order])
        ]
        doc_offsets = sizes_to_offsets(lengths[order])
        chunk_offsets = np.union1d(
            doc_offsets, np.arange(0, len(token_stream), self.window)
        )
        doc_positions = doc_offsets.searchsorted(chunk_offsets[:-1], "right") - 1
        base_sequence_id = shard["shard"][0].as_py() << _SEQUENCE_BITS
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(order[doc_positions]),
                "start": chunk_offsets[:-1] - doc_offsets[doc_positions],
                "length": np.diff(chunk_offsets),
                "token_ids": to_blobs(token_stream, chunk_offsets),
                "doc_tokens": lengths[order[doc_positions]],
                "sequence_id": base_sequence_id + chunk_offsets[:-1] // self.window,
                "offset": chunk_offsets[:-1] % self.window,
            }
        )
