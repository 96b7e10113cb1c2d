"""Recover payloads from messages that are not valid JSON objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions import json_repair, json_values, transport
from lettermend.functions.sql import Sql, lit, struct
from lettermend.operators import hints, payloads
from lettermend.operators.frames import with_columns_once
from lettermend.sources.terms import ErrorTerms

_MESSAGE_COLUMN = "original_message"


def with_decoded_message(df: DataFrame, terms: ErrorTerms) -> DataFrame:
    """Add ``decoded`` and ``inflated`` for ``recover``. Only transport failures reach the UDF."""
    is_transport_error = f"{hints.error_class(terms)} <=> 'transport'"
    other_errors_df = df.filter(f"NOT {is_transport_error}")
    return _decode_and_decompress(df.filter(is_transport_error)).unionByName(
        other_errors_df, allowMissingColumns=True
    )


def recover(decoded_df: DataFrame, condition: Sql, repair_json: bool) -> DataFrame:
    """Try to recover ``payload`` for rows where it is null and ``condition`` is true.

    Transport failures are decoded. With ``repair_json``, malformed JSON is salvaged first,
    and syntax repairs also apply to decoded text. Adds ``recovery_notes``.
    """
    needs_recovery = f"{condition} AND isnull(payload)"
    candidates = f"IF(error_class = 'transport', {_transport_candidates()}, array())"
    if repair_json:
        candidates = _with_syntax_repairs(
            f"concat({_salvage_candidates()}, {candidates})"
        )
    recovered_df = with_columns_once(
        decoded_df,
        winner=f"IF({needs_recovery}, {json_repair.first_valid_object(candidates)}, NULL)",
    )
    return with_columns_once(
        recovered_df,
        payload=f"IF(isnull(winner), payload, {json_values.parse_object('winner.text', is_value=True)})",
        recovery_notes="coalesce(winner.steps, array())",
    ).drop("decoded", "winner")


def salvage_non_objects(df: DataFrame) -> DataFrame:
    """Recover unparseable messages by stripping control characters or wrapping them in objects."""
    stripped_candidate = json_repair.build_control_stripped_candidate(_MESSAGE_COLUMN)
    candidates = f"array({stripped_candidate}, {json_repair.build_wrapped_candidate(_MESSAGE_COLUMN)})"
    return _outcomes(payloads.filter_unparseable(df), candidates)


def repair_syntax(df: DataFrame) -> DataFrame:
    """Repair the JSON syntax of unparseable messages that start with an opening brace."""
    object_like_df = df.filter(json_repair.starts_with_brace(_MESSAGE_COLUMN))
    return _outcomes(
        payloads.filter_unparseable(object_like_df),
        json_repair.build_syntax_candidates(_MESSAGE_COLUMN),
    )


def decode_transport(df: DataFrame, terms: ErrorTerms) -> DataFrame:
    """Decode the unparseable messages of transport failures into JSON objects."""
    unparseable_df = payloads.filter_unparseable(
        df.filter(f"{hints.error_class(terms)} = 'transport'")
    )
    return _outcomes(_decode_and_decompress(unparseable_df), _transport_candidates())


def _outcomes(df: DataFrame, candidates: Sql) -> DataFrame:
    return with_columns_once(
        df, winner=json_repair.first_valid_object(candidates)
    ).selectExpr(
        "dlq_id", "get(winner.steps, 0) AS repair", "winner.text AS payload_json"
    )


def _decode_and_decompress(df: DataFrame) -> DataFrame:
    decoded_df = with_columns_once(df, decoded=transport.decode_base64(_MESSAGE_COLUMN))
    return decoded_df.withColumn("inflated", transport.inflated(F.col("decoded.bytes")))


def _transport_candidates() -> Sql:
    steps = "IF(size(reading.steps) = 0, array('raw_text'), reading.steps)"
    annotated = struct(
        text="reading.text", steps=f"array(concat_ws('_', 'transport_repair', {steps}))"
    )
    candidates = transport.build_decoding_candidates(
        _MESSAGE_COLUMN, "decoded", "inflated.content"
    )
    return f"transform({candidates}, reading -> {annotated})"


def _salvage_candidates() -> Sql:
    candidates = (
        json_repair.build_control_stripped_candidate(_MESSAGE_COLUMN),
        json_repair.build_candidate(_MESSAGE_COLUMN),
        json_repair.build_wrapped_candidate(_MESSAGE_COLUMN),
    )
    annotated = struct(text="salvaged.text", steps=_salvage_notes("salvaged.steps"))
    return f"transform(array({', '.join(candidates)}), salvaged -> {annotated})"


def _with_syntax_repairs(candidates: Sql) -> Sql:
    """Expand the array so that each candidate is followed by its syntax-repaired variants."""
    annotated = struct(
        text="mended.text", steps=f"base.steps || {_salvage_notes('mended.steps')}"
    )
    repairs = f"transform({json_repair.build_syntax_candidates('base.text')}, mended -> {annotated})"
    return f"flatten(transform({candidates}, base -> array(base) || {repairs}))"


def _salvage_notes(steps: Sql) -> Sql:
    return f"transform({steps}, step -> concat({lit('deserialization_repair_')}, step))"
