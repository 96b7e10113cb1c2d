"""Ready-to-run queries that apply the corpus operators to a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Queries that
train a model exclude one fold of the documents from training and flag it as ``held_out``, so the
output can also be used to evaluate the model on unseen rows.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lettermend.llm import (
    decontamination,
    lm_scoring,
    packing,
    pseudonyms,
    quality,
    simhash,
)
from lettermend.llm.language_id import LanguageModel
from lettermend.llm.secret_ledger import BASE_RULES, BlobLedger
from lettermend.llm.toxicity import ToxicityModel
from lettermend.llm.vector_search import VectorIndex
from lettermend.sources.scratch import session_folder

PSEUDONYM_KEY_SETTING = "spark.lettermend.pseudonyms.secret"
LEDGER_SETTING = "spark.lettermend.ledger.dir"

# Insecure: anyone can reverse pseudonyms made with this key. It only exists so that the queries
# run without configuration.
DEMO_PSEUDONYM_KEY = "demonstration"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to the demo key."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY)


def get_duckdb_sql(name: str) -> str:
    """Load the independent DuckDB reference SQL for a query or part of a query."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text()


def _is_in_fold(fold_index: int, of: int) -> Column:
    """Return whether a document is in the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold_index)


def _with_held_out(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def attention_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an attention model and a unigram model."""
    is_held_out = _is_in_fold(1, of=5)
    scored_df = lm_scoring.score_documents(
        table(spark, sf_dir, "documents"), learn_from=~is_held_out
    )
    return _with_held_out(scored_df.drop("learned"), is_held_out)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by inner product, excluding itself.

    Embeddings are quantized in steps of 1/256.
    """
    vectors = table(spark, sf_dir, "embeddings").selectExpr(
        "vec_id",
        "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL))"
        " AS embedding",
    )
    query_vectors = vectors.filter("vec_id % 50 = 0")
    return VectorIndex.build(vectors).search(query_vectors, k=5, skip_own_id=True)


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and list the pseudonyms used."""
    pseudonymized_df = pseudonyms.pseudonymize(
        table(spark, sf_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized_df.selectExpr(
        "doc_id",
        "text",
        "bigint(size(pseudonyms)) AS n_replaced",
        "array_join(transform(pseudonyms, one -> one.kind || ':' || one.pseudonym), ',')"
        " AS pseudonyms",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = table(spark, sf_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    model = ToxicityModel.fit(docs, table(spark, sf_dir, "labels").filter(~is_held_out))
    return _with_held_out(model.score(docs), is_held_out)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched items and minimum edit distance."""
    docs = table(spark, sf_dir, "documents")
    benchmark = table(spark, sf_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS item_ids",
        "array_min(leaks.edits) AS min_edits",
    )


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's nearest language and flag matches too distant to be reliable."""
    docs = table(spark, sf_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    return _with_held_out(
        LanguageModel.fit(docs.filter(~is_held_out)).identify(docs), is_held_out
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, overall and per feature view."""
    docs = table(spark, sf_dir, "documents")
    is_held_out = _is_in_fold(3, of=5)
    labels = table(spark, sf_dir, "labels").filter(~is_held_out)
    return _with_held_out(quality.score_documents(docs, labels), is_held_out)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group.

    Uses three-word shingles and a maximum Hamming distance of 3 per edge.
    """
    groups = simhash.group_near_duplicates(table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base rules.

    Each call uses a new ledger unless ``LEDGER_SETTING`` points the session to a ledger directory.
    """
    ledger = BlobLedger(
        spark, spark.conf.get(LEDGER_SETTING, None) or session_folder(spark)
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    return ledger.scan(table(spark, sf_dir, "documents")).select(
        "version.doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    packed_df = packing.pack_documents(table(spark, sf_dir, "documents"))
    checksum_df = packed_df.withColumn("token_ids", F.crc32("token_ids"))
    return checksum_df.withColumnRenamed("token_ids", "ids_crc32")
