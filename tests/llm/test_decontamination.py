"""Tests that benchmark leak detection agrees with an exhaustive edit-distance search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lettermend.llm import cgk
from lettermend.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    decontaminate,
    find_leaks,
)
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def edit_distances(pattern, text, anywhere):
    """Return the edit distance from the pattern to the passage ending at each text position."""
    row = [0 if anywhere else end for end in range(len(text) + 1)]
    for prefix_len, expected in enumerate(pattern, start=1):
        prev_row, row = row, [prefix_len]
        for end, token in enumerate(text):
            row.append(
                min(
                    prev_row[end] + (expected != token),
                    prev_row[end + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def edited(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["new"], ["new", words[pos]]])
    return words


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_closest_passage_has_minimum_edit_distance(pattern, text):
    distance, start, end = cgk.find_closest_passage(
        np.array(pattern), np.array(text, int)
    )
    assert distance == min(edit_distances(pattern, text, anywhere=True))
    assert distance == edit_distances(pattern, text[start:end], anywhere=False)[-1]


def test_search_meets_recall_target_without_false_positives():
    rng = random.Random(0)
    config = MatchConfig(max_window_words=64)
    items = [
        generate_text(f"item {n}", num_words).split()
        for n, num_words in enumerate([5, 9, 15, 24, 40, 60, 150] * 2)
    ]
    benchmark = pa.table(
        {"item_id": range(len(items)), "text": list(map(" ".join, items))}
    )
    texts, expected = [], set()
    for doc_id in range(420):
        item_id = doc_id % len(items)
        item = items[item_id]
        max_edits = config.edits(len(items[item_id]))
        passage = edited(item, max_edits + rng.choice([0, 0, 0, 3]), rng)
        prefix, suffix = (
            generate_text((doc_id, side).__repr__(), rng.choice([0, 20]))
            for side in "ab"
        )
        texts.append(" ".join([prefix, *passage, suffix]))
        if (
            edits := min(edit_distances(item, texts[-1].split(), anywhere=True))
        ) <= max_edits:
            expected.add((doc_id, item_id, edits))

    leaks = BenchmarkIndex(benchmark, config).search(pa.array(texts)).to_pylist()
    actual = {
        (doc_id, leak["item_id"], leak["edits"])
        for doc_id, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    }
    assert actual <= expected
    assert len(actual) >= config.recall * len(expected) > 300


def test_finds_leaks_in_edge_case_rows_across_benchmark_blocks(spark):
    first = generate_text("first", 30)
    second = generate_text("second", 12, "bb")
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, second.upper()),
        (4, "ka"),
        (5, None),
        (None, first),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [
        f"{generate_text(0, 20_000)} {first}",
        "!! | ".join(second.title().split()) + f"\n{first}",
        " ".join(first.split()[:20]),
        " ".join(first.split()[20:]),
    ]
    rows = [
        *make_document_rows(texts),
        {"doc_id": None, "text": first},
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    config = MatchConfig(block_bytes=150)
    leaks = [
        [(1, 0, 20_000, 20_030)],
        [(1, 0, 12, 42), (2, 0, 0, 12), (3, 0, 0, 12)],
        [],
        [],
    ]
    leaks += [[(1, 0, 0, 30)], *[[]] * len(make_edge_case_rows())]
    expected = [
        (row["doc_id"], bool(doc_leaks), doc_leaks)
        for row, doc_leaks in zip(rows, leaks)
    ]
    assert_same_rows(find_leaks(docs, benchmark, config), expected)
    clean_df = documents(
        spark, [row for row, doc_leaks in zip(rows, leaks) if not doc_leaks]
    )
    assert_same_rows(decontaminate(docs, benchmark), clean_df)


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c d e f")]), (["a b c d e f", ""], [])]
)
def test_empty_tables(spark, texts, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks_df = find_leaks(documents(spark, make_document_rows(texts)), benchmark)
    assert_same_rows(leaks_df, [(doc_id, False, []) for doc_id in range(len(texts))])
