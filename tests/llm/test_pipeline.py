"""Tests that run each corpus pipeline stage on the previous stage's output."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lettermend.llm.support.subwords import Subwords
from lettermend.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 25)
# Fake card number, for testing only.
CARD_NUMBER = "4111111111111111"


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, folder):
    long_text = generate_text("copied", 3000)
    cases = [
        long_text,
        long_text.upper(),
        long_text + " ka",
        f"{generate_text('a', 50)} {BENCHMARK_ITEM}",
        f"{generate_text('b', 50)} {CARD_NUMBER}",
    ]
    rows = make_document_rows(
        [*cases, *(generate_text(n, 20 + 5 * n) for n in range(40))], lang="aa"
    )
    docs = documents(
        spark,
        [
            *rows,
            *make_document_rows(["совсем другой язык " * 9], first=-1),
            *make_edge_case_rows(),
        ],
    )

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids[name], docs = (
            sorted(row.doc_id for row in dropped_df.collect()),
            output_df,
        )
    assert dropped_ids == {
        "language_id": [-1, *range(9000, 9006)],
        "near_dedup": [1, 2, 9100],
        "decontamination": [3],
        "pii": [],
    }

    pieces = (
        corpus_pipeline.pack_sequences(spark, docs, folder).orderBy("start").collect()
    )
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in docs.collect()}
    ids = np.frombuffer(
        b"".join(piece.token_ids for piece in pieces if piece.doc_id == 4), "<u4"
    )
    text = Tokenizer.from_str(Subwords.load().definition).decode(ids[:-1].tolist())
    assert (
        text[:-16] == cases[4][:-16]
        and text[-16:].isdigit()
        and CARD_NUMBER not in text
    )


def test_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
