"""Tests for the toxicity, language and quality classifiers on held-out data and edge cases."""

import random

import numpy as np
import pytest

from lettermend.llm import language_id, quality, queries
from lettermend.llm.language_id import LanguageModel
from lettermend.llm.quality_views import with_feature_views
from lettermend.llm.toxicity import ToxicityModel, Training
from lettermend.sources.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

# These words and their misspellings below are synthetic.
INSULTS = ("grubblewort", "snarfhead", "dungwhistle")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, flag int").selectExpr(
        "doc_id", "flag AS toxic", "flag AS quality"
    )


def held_out(spark, sample, query, ground_truth_table):
    ground_truth_df = queries.table(spark, str(sample), ground_truth_table)
    return (
        query(spark, str(sample))
        .where("held_out")
        .join(ground_truth_df, "doc_id")
        .toArrow()
        .to_pandas()
    )


def test_toxicity_accuracy_on_held_out_documents(spark, sample):
    rows = held_out(spark, sample, queries.toxicity_scores, "labels")
    assert (rows.predicted == rows.toxic).mean() > 0.93
    assert rows.predicted[rows.toxic == 1].mean() > 0.6
    assert ((rows.score >= 0.5) == rows.predicted).all()


def test_toxicity_generalizes_to_unseen_misspellings(spark):
    texts = [
        generate_text(n, 50) + (f" {INSULTS[n % 3]}" if n % 4 == 0 else "")
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (9000, None),
        (-1, 0),
        (1, 0),
    ]
    docs_df = documents(spark, make_document_rows(texts) + make_edge_case_rows())
    model = ToxicityModel.fit(
        docs_df, labels(spark, label_rows), training=Training(max_rows=300)
    )

    unseen_words = [
        "GRUBLEWORT!",
        "snarfheadd",
        "dungwh1stle dungwhistel",
        "",
        "kettle",
    ]
    unseen_df = documents(
        spark,
        make_document_rows(
            f"{generate_text(word, 30)} {word}" for word in unseen_words
        ),
    )
    assert [row.predicted for row in model.score(unseen_df).collect()] == [
        1,
        1,
        1,
        0,
        0,
    ]
    edge_case_predictions = model.score(
        documents(spark, make_edge_case_rows())
    ).collect()
    assert [row.predicted for row in edge_case_predictions] == [0] * len(
        make_edge_case_rows()
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("balanced", [True, False])
def test_class_balancing_flags_word_with_minority_toxic_labels(spark, balanced):
    texts = [INSULTS[0]] * 30 + ["kettle"] * 170
    labels_df = labels(spark, [(n, int(n < 10)) for n in range(len(texts))])
    docs_df = documents(spark, make_document_rows(texts))
    model = ToxicityModel.fit(docs_df, labels_df, training=Training(balanced=balanced))
    predictions = model.score(
        documents(spark, make_document_rows([INSULTS[0], "kettle", ""]))
    ).collect()
    assert [row.predicted for row in predictions] == [balanced, 0, 0]


@pytest.mark.parametrize(("marks", "predicted"), [([], 0), ([(0, 1), (1, 1)], 1)])
def test_toxicity_handles_empty_or_single_class_labels(spark, marks, predicted):
    docs_df = documents(spark, make_document_rows(["some text", None]))
    predictions = (
        ToxicityModel.fit(docs_df, labels(spark, marks)).score(docs_df).collect()
    )
    assert [row.predicted for row in predictions] == [predicted] * 2


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    rows = held_out(spark, sample, queries.identified_languages, "documents")
    assert (rows.lang_pred == rows.lang).mean() > 0.98
    assert rows.rejected.mean() < 0.01
    assert rows.score.between(0, 1).all()


def test_language_id_rejects_unknown_languages_and_accepts_short_texts(spark):
    # Language "two" has two very different variants, each of which needs its own centroid.
    lang_by_variant = {"aa": "one", "bb": "two", "cc": "two"}
    rows = [
        {
            "doc_id": n,
            "text": generate_text(n, 5 + 3 * n, variant),
            "lang": lang_by_variant[variant],
        }
        for variant in SYLLABLES
        for n in range(60)
    ]
    duplicates = [rows[0]] * 300
    config = language_id.TrainingConfig(rows_per_language=50)
    model = LanguageModel.fit(
        documents(spark, rows + duplicates + make_edge_case_rows()), training=config
    )

    known_texts = [
        generate_text("new", num_words, variant)
        for variant in SYLLABLES
        for num_words in (4, 5000)
    ]
    predictions = model.identify(
        documents(spark, make_document_rows(known_texts))
    ).collect()
    assert [row.lang_pred for row in predictions] == ["one"] * 2 + ["two"] * 4
    assert not any(row.rejected for row in predictions)
    assert all(row.score > 0.9 for row in predictions[1::2])

    unknown_texts = [
        "это совсем другой язык и другая письменность " * 5,
        "jdy wyjdz gdj hyj dwg bjdyg " * 9,
    ]
    edge_case_df = documents(
        spark, make_document_rows(unknown_texts) + make_edge_case_rows()
    )
    predictions = {
        row.doc_id: row[1:] for row in model.identify(edge_case_df).collect()
    }
    assert all(
        predictions[n][0] in lang_by_variant.values() and predictions[n][2]
        for n in (0, 1)
    )
    assert all(predictions[n] == ("und", 0.0, True) for n in range(9000, 9004))
    accepted_df = model.accepted(edge_case_df)
    assert accepted_df.columns == edge_case_df.columns
    # Document 9005 repeats a single character from a known language, so it is treated as short text.
    assert [row.doc_id for row in accepted_df.collect()] == [
        9005,
        9006,
        9100,
        9100,
        None,
        None,
    ]


def test_language_id_without_training_data_accepts_alphabetic_text(spark):
    model = LanguageModel.fit(documents(spark, []))
    predictions = model.identify(
        documents(spark, make_document_rows(["word", "42"]))
    ).collect()
    assert [row[1:] for row in predictions] == [("und", 0.0, False), ("und", 0.0, True)]
    assert model.identify(documents(spark, [])).collect() == []


def test_quality_accuracy_on_held_out_documents(spark, sample):
    rows = held_out(spark, sample, queries.quality_scores, "labels")
    assert (rows.predicted == rows.quality).mean() > 0.97
    assert ((rows.score - rows.quality) ** 2).mean() < 0.03


def test_co_training_content_view_learns_unlabelled_spam_from_metadata_view(spark):
    rng = random.Random(0)

    def make_document(doc_id):
        text = generate_text(doc_id, 80)
        if doc_id % 3 == 1:
            text = text.upper()
        elif doc_id % 3 == 2:
            text = (
                "".join(
                    char if char == " " else rng.choice("0123456789")
                    for char in text[:350]
                )
                + text[350:]
            )
        return {
            "doc_id": doc_id,
            "text": text,
            "source": "farm" if doc_id % 3 else "library",
        }

    # Digit-heavy documents are never labelled, but share a source with the all-uppercase ones.
    labels_df = spark.createDataFrame(
        [(n, 1 - n % 3) for n in range(120) if n % 3 < 2], "doc_id long, label int"
    )
    features_df = with_feature_views(
        documents(spark, list(map(make_document, range(600)))),
        "doc_id",
        "text",
        ["source"],
    )
    features_df = materialize(features_df.join(labels_df, "doc_id", "left"))

    def compute_content_scores(rounds):
        model = quality.QualityModel.fit(
            features_df, quality.CoTrainingConfig(rounds=rounds)
        )
        assert all(
            min(pseudo_label_counts.values()) > 0
            for pseudo_label_counts in model.exchanged
        )
        return np.array(
            [
                row.content_score
                for row in model.score(features_df).orderBy("doc_id").collect()
            ]
        )

    baseline_scores = compute_content_scores(0)
    co_trained_scores = compute_content_scores(2)
    assert co_trained_scores[2::3].max() < 0.5 < baseline_scores[2::3].mean()
    assert co_trained_scores[0::3].min() > 0.8


@pytest.mark.parametrize(
    "marks", [[], [(9000, 0), (9100, 1), (9100, 0), (9006, 1), (None, 1), (9001, None)]]
)
def test_quality_handles_edge_case_rows(spark, marks):
    config = quality.CoTrainingConfig(rounds=1)
    scored_df = quality.score_documents(
        documents(spark, make_edge_case_rows()), labels(spark, marks), settings=config
    )
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 if marks else score == 0.5 for score in scores)


def test_quality_handles_empty_input(spark):
    assert (
        quality.score_documents(documents(spark, []), labels(spark, [(1, 1)])).collect()
        == []
    )
