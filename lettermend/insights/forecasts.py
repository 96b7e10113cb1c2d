"""Predict error types and discard risk with models trained on historical DLQ records."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions.sql import Sql, lit
from lettermend.functions.text import all_matches, is_blank, label, replaced
from lettermend.operators import decisions, fetch, hints
from lettermend.operators.frames import with_columns_once, prepare_for_skew_join
from lettermend.settings import Settings
from lettermend.sources.scratch import staged

# Feature hashing dimension, which bounds the risk model's size regardless of input cardinality.
_NUM_RISK_FEATURES = 2**12
# L2 regularization strength of the risk model, expressed as a number of training records.
_RISK_PRIOR = 5.0


def infer_error_types(dlq_df: DataFrame, train_before: datetime) -> DataFrame:
    """Predict an error type from the error message alone for each record outside the training set.

    The model is a decision list (Yarowsky, 1994). Each message feature (``cue``) votes for the type
    it most often occurs with, and the highest-confidence vote wins. The list is kept as a
    distributed DataFrame, so it scales to large vocabularies and many error types.
    """
    messages_df = dlq_df.filter(f"NOT {is_blank('error_message')}").selectExpr(
        "dlq_id",
        f"nullif({label('error_type')}, '') AS actual_type",
        f"{replaced('lower(error_message)', '[0-9]+', '#')} AS wording",
        _build_training_flag("actual_type", train_before),
    )
    train_df = messages_df.filter("trains").groupBy("wording", "actual_type").count()
    votes_df = _compute_majority_votes(_extract_message_features(train_df), "cue")
    # Messages with no known features fall back to the majority class.
    majority_vote = _compute_majority_votes(train_df).scalar()
    inference_df = messages_df.filter("NOT trains").withColumn(
        "wording_id", F.sha2("wording", 256)
    )
    predictions_df = (
        _extract_message_features(
            inference_df.select("wording_id", "wording").distinct()
        )
        .join(prepare_for_skew_join(votes_df), "cue")
        .groupBy("wording_id")
        .agg(F.max("vote").alias("vote"))
    )
    return (
        inference_df.join(prepare_for_skew_join(predictions_df), "wording_id", "left")
        .withColumn("vote", F.greatest("vote", majority_vote))
        .select("dlq_id", "actual_type", "vote.predicted_type", "vote.confidence")
    )


def discard_risk(
    dlq_df: DataFrame, settings: Settings, train_before: datetime
) -> DataFrame:
    """Predict discard probability for due records and reprocessed records outside the training set.

    Fits a logistic regression on features known at failure time. Outcomes are used only as labels.
    """
    is_discarded = f"IF(reprocessed, {decisions.decision_in(decisions.DISCARD)}, NULL)"
    features_df = dlq_df.selectExpr(
        "dlq_id",
        f"{is_discarded} AS discarded",
        _build_training_flag("discarded", train_before),
        f"isnotnull(discarded) OR {fetch.is_due(settings)} AS wanted",
        f"{_build_risk_features()} AS traits",
    )
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_RISK_FEATURES,
        binary=True,
    )
    inference_df = features_df.filter("wanted AND NOT trains")
    train_df = features_df.filter("trains").selectExpr(
        "traits", "double(discarded) AS label"
    )
    with staged(train_df) as staged_train_df:
        train_count, discard_count = staged_train_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if discard_count in (0, train_count):
            return inference_df.select(
                "dlq_id",
                "discarded",
                F.lit((discard_count + 1) / (train_count + 2)).alias("risk"),
            )
        estimator = LogisticRegression(
            regParam=_RISK_PRIOR / train_count,
            standardization=False,
            maxIter=30,
            tol=1e-3,
        )
        model = estimator.fit(hashing_tf.transform(staged_train_df))
    return model.transform(hashing_tf.transform(inference_df)).select(
        "dlq_id", "discarded", vector_to_array("probability")[1].alias("risk")
    )


def _build_training_flag(label_column: str, train_before: datetime) -> Sql:
    in_period = f"coalesce(failed_timestamp < {lit(train_before)}, false)"
    return f"isnotnull({label_column}) AND {in_period} AS trains"


def _compute_majority_votes(train_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's ``vote``: its most frequent error type and a smoothed confidence."""
    counts_df = train_df.groupBy(*group_cols, "actual_type").agg(
        F.sum("count").alias("letters")
    )
    vote = F.struct(
        (F.max("letters") / (F.sum("letters") + 1)).alias("confidence"),
        F.expr("max(struct(letters, actual_type)).actual_type AS predicted_type"),
    )
    return counts_df.groupBy(*group_cols).agg(vote.alias("vote"))


def _extract_message_features(messages_df: DataFrame) -> DataFrame:
    """Explode each message into one row per feature (``cue``): its hash, unigrams and bigrams."""
    tokenized_df = with_columns_once(
        messages_df, words=all_matches("wording", r"[\p{L}#]+")
    )
    bigrams = (
        "transform(words, (word, place) -> concat_ws(' ', word, get(words, place + 1)))"
    )
    features = f"array_distinct(array(sha2(wording, 256)) || words || {bigrams})"
    return tokenized_df.selectExpr(
        "* EXCEPT (wording, words)", f"explode({features}) AS cue"
    )


def _build_risk_features() -> Sql:
    """Build the risk model's features as an array of ``name=value`` strings."""
    scalar_features = {
        "type": label("error_type"),
        "retries": f"least({hints.RETRY_COUNT}, 10)",
        "table": "table_name",
        "size": "int(log2(octet_length(original_message) + 1))",
        "readable": "isnull(json_object_keys(original_message))",
    }
    array_features = {
        "word": all_matches("lower(error_message)", r"\p{L}+"),
        "name": "json_object_keys(original_message)",
        "detail": "json_object_keys(error_details)",
    }
    scalar_exprs = ", ".join(
        f"concat_ws('=', '{name}', string({sql}))"
        for name, sql in scalar_features.items()
    )
    array_exprs = (
        f"transform(coalesce({sql}, array()), one -> concat('{name}=', one))"
        for name, sql in array_features.items()
    )
    return " || ".join((f"array({scalar_exprs})", *array_exprs))
