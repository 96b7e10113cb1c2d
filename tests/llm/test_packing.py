"""Tests that sequence packing preserves all tokens, limits padding and groups related documents."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lettermend.llm import bm25, packing, queries
from lettermend.llm.support.subwords import Subwords
from lettermend.llm.support.words import tokenize_normalized_words, tokenize_words
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_as_dicts

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "a",
    "Bc",
    "'s",
    "é",
    "語",
    "7",
    "!",
    "<|endoftext|>",
]


@cache
def tokenizers():
    subwords = Subwords.load()
    return subwords, Tokenizer.from_str(subwords.definition)


def token_ids(text):
    return tokenizers()[1].encode(text or "", add_special_tokens=False).ids


def group_by_sequence(pieces, window):
    """Group pieces by sequence in offset order, asserting they are contiguous and fit the window."""
    grouped = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        preceding = grouped[piece["sequence_id"]]
        assert (
            piece["offset"]
            == sum(p["length"] for p in preceding)
            <= window - piece["length"]
        )
        preceding.append(piece)
    return grouped


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    ids, offsets = tokenizers()[0].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *"⺀。İ𠀀"]) | st.text(max_size=2)).map(
            "".join
        )
    )
)
def test_word_normalization_matches_full_text_regex(texts):
    texts = pa.array(["sliced off", *texts])[1:]
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " "
    )
    cjk_pattern = r"([\p{Han}\p{Hiragana}\p{Katakana}])"
    expected = tokenize_words(
        pc.replace_substring_regex(normalized, cjk_pattern, r" \1 ")
    )
    actual = tokenize_normalized_words(texts)
    assert actual.vocabulary == expected.vocabulary
    assert actual.codes.tolist() == expected.codes.tolist()
    assert actual.offsets.tolist() == expected.offsets.tolist()


def test_regex_input_does_not_grow_with_text_length(monkeypatch):
    regex_inputs = []

    def make_spy(regex_fn):
        return lambda texts, *args: regex_inputs.extend(texts.to_pylist()) or regex_fn(
            texts, *args
        )

    for name in ("match_substring_regex", "replace_substring_regex"):
        monkeypatch.setattr(pc, name, make_spy(getattr(pc, name)))
    assert bm25.Bags.of(pa.array(["Größe, 語語! " * 1000])).counts.sum() == 3000
    assert len("".join(regex_inputs)) < 10


def test_inverted_index_scores_match_bm25_formula():
    texts = [generate_text(n, 3 * n) for n in range(12)]
    term_counts = [Counter(text.split()) for text in texts]
    total_words = sum(bag.total() for bag in term_counts)

    def score_term(term, bag):
        doc_freq = sum(term in doc_terms for doc_terms in term_counts)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() * len(texts) / total_words))
        )

    bags = bm25.Bags.of(pa.array(texts))
    doc_freqs = np.bincount(
        bags.terms % bm25.FREQUENCY_SLOTS, minlength=bm25.FREQUENCY_SLOTS
    )
    index = bm25.InvertedIndex(
        bags, bm25.Statistics.of(doc_freqs, len(texts), total_words)
    )
    for seed, query in enumerate(term_counts):
        expected = [sum(score_term(term, bag) for term in query) for bag in term_counts]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)


def test_top_unused_neighbours_fill_window_and_split_document_seeds_next():
    scores = {0: [9, 1, 0, 5, 4, 0], 4: [9, 0, 2, 9, 9, 3], 1: [0, 9, 0, 0, 0, 0]}
    order = packing.order_documents(
        [4, 2, 2, 3, 6, 7], lambda seed: np.array(scores[seed]), window=10
    )
    assert list(order) == [0, 3, 4, 5, 1, 2]


def test_query_packs_each_token_once_with_little_padding(spark, sample):
    rows = collect_as_dicts(queries.table(spark, str(sample), "documents"))
    tokens_by_doc = {row["doc_id"]: [*token_ids(row["text"]), 0] for row in rows}
    packed_counts = Counter()
    pieces = collect_as_dicts(queries.packed_pieces(spark, str(sample)))
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_tokens = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(doc_tokens),
        )
        packed_counts[piece["doc_id"]] += piece["length"]
        piece_tokens = np.array(
            doc_tokens[piece["start"] : packed_counts[piece["doc_id"]]], "<u4"
        )
        assert piece["ids_crc32"] == zlib.crc32(piece_tokens)
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.998 * 1024 * len(group_by_sequence(pieces, 1024))


def test_edge_case_rows_round_trip_through_sequences(spark):
    pieces = packing.pack_documents(
        documents(spark, make_edge_case_rows()), window=100, end_id=7, shard_bytes=1500
    )
    grouped = group_by_sequence(collect_as_dicts(pieces), 100)
    actual = Counter()
    for sequence in packing.assemble_sequences(
        pieces, window=100, padding_id=9
    ).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        padding = 0 if sequence.length.bit_count() == 1 else 100 - sequence.length
        assert ids[sequence.length :] == [9] * padding
        for piece in grouped[sequence.sequence_id]:
            indexed_tokens = enumerate(
                ids[piece["offset"] :][: piece["length"]], start=piece["start"]
            )
            actual.update(
                (piece["doc_id"], *indexed_token) for indexed_token in indexed_tokens
            )
    assert actual == Counter(
        (row["doc_id"], *indexed_token)
        for row in make_edge_case_rows()
        for indexed_token in enumerate([*token_ids(row["text"]), 7])
    )


def test_groups_related_documents_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        make_document_rows(
            generate_text(n, 25, list(SYLLABLES)[n % 3]) for n in range(300)
        ),
    )
    pieces = collect_as_dicts(packing.pack_documents(docs, window=400))
    topic_sets = [
        {piece["doc_id"] % 3 for piece in sequence}
        for sequence in group_by_sequence(pieces, 400).values()
    ]
    assert sum(len(topics) > 1 for topics in topic_sets) <= 3 < len(topic_sets) / 10
    assert_same_rows(packing.pack_documents(docs.repartition(3), window=400), pieces)


def test_duplicate_texts_are_balanced_across_shards(spark):
    pieces = packing.pack_documents(
        documents(spark, make_document_rows(["one text"] * 1000)), shard_bytes=52_000
    )
    shard_sizes = Counter(row.sequence_id >> 32 for row in pieces.collect())
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 140


def test_empty_table(spark):
    assert (
        packing.assemble_sequences(
            packing.pack_documents(documents(spark, []))
        ).collect()
        == []
    )
