"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. Its result is written as Parquet to the
cluster's shared checkpoint directory and read back, so executor loss never reruns an earlier stage.

The first stage drops documents with no alphabetic characters, including null and empty text. Nulls
in other columns and any extra columns pass through the first four stages. The second stage keeps
one row per set of duplicates. Text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lettermend.llm import decontamination, packing, pseudonyms, simhash
from lettermend.llm.language_id import LanguageModel
from lettermend.llm.queries import get_pseudonym_key, table
from lettermend.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled documents and drop documents in no known language.

    Text with no alphabetic characters is also dropped. If there are no labels, the rest is kept.
    """
    return LanguageModel.fit(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per SimHash group. Documents with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` table item. Null and empty text is kept."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, preserving all rows, null text and text lengths."""
    return docs.withColumn(
        "text", pseudonyms.pseudonymize_text("text", get_pseudonym_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of 1024-token sequences. Null text becomes an end token."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    df = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
