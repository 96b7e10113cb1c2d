"""BM25 scoring (Robertson and Zaragoza, 2009) of a document shard, using corpus-wide statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lettermend.llm.support.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    count_pairs,
    concat_ranges,
    segment_sums,
)
from lettermend.llm.support.words import tokenize_normalized_words

K1, B = 1.2, 0.75
# Number of term hash buckets for document frequencies, independent of vocabulary size.
FREQUENCY_SLOTS = 1 << 20


@dataclass(frozen=True)
class Bags:
    """A bag of words per document: distinct ``terms`` as 31-bit hashes, and their ``counts``."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Count the terms in each text after lowercasing and removing punctuation."""
        words = tokenize_normalized_words(texts)
        doc_indices, terms, counts = count_pairs(
            offsets_to_segment_ids(words.offsets), (words.hashes() >> 33).astype(int)
        )
        return cls(
            terms,
            counts.astype(np.int32),
            doc_indices.searchsorted(np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class Statistics:
    """Corpus-wide BM25 statistics: inverse document frequencies and average document length."""

    idf: np.ndarray
    mean_words: float

    @classmethod
    def of(cls, doc_freqs: np.ndarray, num_docs: int, num_words: int) -> "Statistics":
        """Compute the statistics from per-bucket document frequencies and corpus totals."""
        doc_freqs = doc_freqs.clip(max=num_docs)
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(num_words, 1) / max(num_docs, 1))


class InvertedIndex:
    """Posting lists for the terms in a shard, with precomputed BM25 impact scores."""

    def __init__(self, bags: Bags, statistics: Statistics):
        doc_indices = offsets_to_segment_ids(bags.offsets)
        relative_length = (
            segment_sums(bags.counts, bags.offsets) / statistics.mean_words
        )
        saturation = bags.counts + K1 * (1 - B + B * relative_length)[doc_indices]
        impact = (
            statistics.idf[bags.terms % FREQUENCY_SLOTS]
            * bags.counts
            * (K1 + 1)
            / saturation
        )
        # Pack each term with its index so that one sort yields both the postings and the term IDs.
        packed = np.sort(bags.terms.astype(np.int64) << 32 | np.arange(len(bags.terms)))
        term_order = packed & 0xFFFFFFFF
        is_new_term = np.diff(packed >> 32, prepend=-1) > 0
        self._terms = np.empty_like(term_order)
        self._terms[term_order] = is_new_term.cumsum() - 1
        self._documents = doc_indices[term_order].astype(np.intp)
        self._impacts = impact[term_order]
        self._starts = np.flatnonzero(is_new_term)
        self._offsets = bags.offsets
        self._sizes = np.diff(self._starts, append=len(packed))

    def scores(self, query_doc_idx: int) -> np.ndarray:
        """Score all documents, using the distinct terms of the given document as the query."""
        terms = self._terms[
            self._offsets[query_doc_idx] : self._offsets[query_doc_idx + 1]
        ]
        postings = concat_ranges(self._starts[terms], self._sizes[terms])
        scores = np.zeros(len(self._offsets) - 1)
        np.add.at(scores, self._documents[postings], self._impacts[postings])
        return scores
