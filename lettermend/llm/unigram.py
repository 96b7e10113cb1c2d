"""A corpus-wide unigram language model, used as the baseline for the attention model.

The vocabulary grows with the corpus, so it is kept in a DataFrame. Only a fixed number of the most
frequent words are broadcast, since they would skew a join. The rest are looked up with a join.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lettermend.llm.support.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    to_lists,
    to_structs,
)
from lettermend.llm.support.words import TokenizedTexts, tokenize_words
from lettermend.llm.support.workers import (
    iter_batch_slices,
    make_column_udf,
    map_batches,
)
from lettermend.sources.scratch import materialize

SMOOTHING = 0.5
MAX_BROADCAST_WORDS = 250_000

# Longer words are replaced with a digest to bound the key size.
_MAX_WORD_LENGTH = 64
# A task flushes its partial counts once it has buffered more than this many rows.
_MAX_BUFFERED_COUNTS = 500_000


@dataclass(frozen=True)
class Unigram:
    """Training token counts. Tokens are ASCII-lowercased words plus one end token per text."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, corpus: DataFrame) -> "Unigram":
        """Fit the model by counting tokens in ``text`` for rows where ``learned`` is true."""
        partial_counts_df = map_batches(
            corpus.select("text", "learned"),
            _count_words,
            "word string, count long, uses long",
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("count", "uses"))
        counts_df = materialize(partial_counts_df.groupBy("word").agg(*sum_exprs))
        text_count = corpus.filter("learned").count()
        word_count, vocab_size = counts_df.selectExpr(
            "sum(count)", "count_if(count > 0)"
        ).first()
        return cls(
            counts_df,
            text_count,
            (word_count or 0) + text_count,
            vocab_size + (text_count > 0),
        )

    def tally(
        self, text: Column, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> Column:
        """Compute partial text stats from the broadcast words, listing the rest for ``complete``."""
        top_words_df = self.counts.orderBy(F.desc("uses"), "word").limit(
            max_broadcast_words
        )
        return make_column_udf(
            self.counts.sparkSession,
            partial(
                _compute_text_stats,
                top_words_df.select("word", "count").toArrow().combine_chunks(),
            ),
            "words long, known long, gain double, others array<string>",
        )(text)

    def complete(self, df: DataFrame, tallies_df: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` columns to ``df``.

        Both inputs must have a unique ``row`` key and the corresponding ``tally`` column.
        """
        rare_words_df = tallies_df.selectExpr("row", "explode(tally.others) AS word")
        matches_by_row = rare_words_df.join(
            self.counts.filter("count > 0"), "word"
        ).groupBy("row")
        rare_word_gain = F.sum(F.log10(1 + F.col("count") / SMOOTHING))
        joined_df = df.join(
            matches_by_row.agg(
                F.count("*").alias("known"), rare_word_gain.alias("gain")
            ),
            "row",
            "left",
        )

        oov_log_prob = math.log10(
            SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1))
        )
        end_token_gain = math.log10(1 + self.texts / SMOOTHING)
        n_tokens = F.col("tally.words") + 1
        total_gain = F.col("tally.gain") + F.zeroifnull("gain") + end_token_gain
        return joined_df.withColumns(
            {
                "n_tokens": n_tokens,
                "n_known": F.col("tally.known")
                + F.zeroifnull("known")
                + int(self.texts > 0),
                "train_tokens": F.lit(self.tokens).cast("long"),
                "base_score": n_tokens * oov_log_prob + total_gain,
            }
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    tokens = tokenize_words(pc.ascii_lower(texts))
    is_too_long = pc.greater(pc.binary_length(tokens.vocabulary), _MAX_WORD_LENGTH)
    long_words = tokens.vocabulary.filter(is_too_long).cast(pa.binary()).to_pylist()
    digests = [" " + hashlib.sha256(word).hexdigest() for word in long_words]
    vocabulary = pc.replace_with_mask(
        tokens.vocabulary, is_too_long, pa.array(digests, texts.type)
    )
    return TokenizedTexts(vocabulary, tokens.codes, tokens.offsets)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in iter_batch_slices(batches, "text"):
        tokens = _tokenize(batch["text"])
        is_training = batch["learned"].to_numpy(zero_copy_only=False)[
            offsets_to_segment_ids(tokens.offsets)
        ]
        train_counts = np.bincount(
            tokens.codes[is_training], minlength=len(tokens.vocabulary)
        )
        total_counts = np.bincount(tokens.codes)
        buffer.append(
            pa.table(
                {"word": tokens.vocabulary, "count": train_counts, "uses": total_counts}
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
    sums = grouped.aggregate([("count", "sum"), ("uses", "sum")])
    return sums.rename_columns({"count_sum": "count", "uses_sum": "uses"}).to_batches()


def _compute_text_stats(most_used: pa.Table, texts: pa.Array) -> pa.Array:
    tokens = _tokenize(texts)
    lookup_indices = pc.index_in(tokens.vocabulary, most_used["word"])
    counts = most_used["count"].take(lookup_indices).fill_null(0).to_numpy()
    is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)[tokens.codes]
    return to_structs(
        words=np.diff(tokens.offsets),
        known=segment_sums((counts > 0)[tokens.codes], tokens.offsets, np.int64),
        gain=segment_sums(
            np.log10(1 + counts / SMOOTHING)[tokens.codes], tokens.offsets
        ),
        others=to_lists(
            tokens.vocabulary.take(tokens.codes[is_rare]),
            sizes_to_offsets(is_rare)[tokens.offsets],
        ),
    )
