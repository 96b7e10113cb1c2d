"""Incremental secret scanning in pure Spark SQL, backed by a content-addressed ledger.

Each document version is keyed by the SHA-256 of its text, its *blob*. The ledger records which rule
versions have scanned each blob, along with their findings. A scan processes only the (blob, rule)
pairs missing from the ledger, then joins the findings back to every path and version with that
blob. Copies, renames and unchanged history are therefore not rescanned, and changing a rule reruns
only that rule. The ledger stores match offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lettermend.functions.sql import Sql, lit
from lettermend.llm.support.joins import salted_left_join
from lettermend.llm.support.workers import named
from lettermend.sources.scratch import materialize, staged
from lettermend.sources.tables import Table

# Each scanned (blob, rule) pair has one marker row with null offsets, plus one row per finding.
_LEDGER_SCHEMA = "blob binary, rule string, start long, end long"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule defined by a Java regex.

    Reports leftmost, non-overlapping matches whose capture ``group`` has at least ``min_length``
    characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# PEM private keys, JSON web tokens, passwords in URLs, and tokens with a known vendor prefix.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]+-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}+:[^\s/@]{3,128}+@"),
    Rule("prefixed_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"),
)


class BlobLedger:
    """Persistent scan state, stored in a directory shared by all executors.

    Each scan commits atomically, so an interrupted scan is safe to rerun.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES):
        if not rules:
            raise ValueError("a ledger needs at least one rule")
        self.table = Table(spark, folder, layout=StructType.fromDDL(_LEDGER_SCHEMA))
        self.rules = list(dict.fromkeys(rules))

    def scan(
        self,
        versions: DataFrame,
        *,
        id_columns: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Incrementally scan document versions, update the ledger and return their findings.

        ``id_columns`` identify a version, for example by path and revision. The result has one row
        per input row, with those columns in the ``version`` struct, the hex-encoded ``blob``, and
        a ``findings`` array. Each finding has ``kind``, ``start`` and ``end`` (zero-based code
        point offsets, end exclusive). Findings are sorted by start, then by rule order.

        Texts are never truncated, and null text is treated as empty. Ids may be null or
        duplicated. Empty input returns no rows.
        """
        text = F.coalesce(named(text_column), F.lit(""))
        hashed_df = versions.select(
            F.struct(*map(named, id_columns)).alias("version"),
            F.unhex(F.sha2(text, 256)).alias("blob"),
            text.alias("text"),
        ).withColumn("copy", F.xxhash64("version"))
        blob_refs = materialize(hashed_df.drop("text"))

        with staged(self._unseen(blob_refs)) as pending_df:
            if not pending_df.isEmpty():
                entries = self._examine(hashed_df.join(pending_df, ["blob", "copy"]))
                self.table.append(entries, write_id=uuid4().hex)

        return salted_left_join(
            blob_refs, self._findings(), "blob", spread_by="copy"
        ).selectExpr(
            "version",
            "lower(hex(blob)) AS blob",
            "coalesce(findings, array()) AS findings",
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])

    def _entries(self) -> DataFrame:
        return self.table.scan().filter(
            F.col("rule").isin([rule.version for rule in self.rules])
        )

    def _unseen(self, blob_refs: DataFrame) -> DataFrame:
        """Return one ``copy`` of each blob that needs scanning, with its ``pending`` rules."""
        markers_by_blob = self._entries().filter("isnull(start)").groupBy("blob")
        blobs = blob_refs.groupBy("blob").agg(F.min("copy").alias("copy"))
        scan_status_df = blobs.join(
            markers_by_blob.agg(F.collect_set("rule").alias("seen")), "blob", "left"
        )
        pending_rules = F.array_except(self._versions(), F.coalesce("seen", F.array()))
        return scan_status_df.select(
            "blob", "copy", pending_rules.alias("pending")
        ).filter("size(pending) > 0")

    def _examine(self, blobs: DataFrame) -> DataFrame:
        """Scan the pending (blob, rule) pairs and return their ledger rows.

        Offsets are computed as running sums of gap and match lengths.
        """
        rule_exprs = ", ".join(
            f"if(array_contains(pending, {lit(rule.version)}), {_steps(rule)}, array())"
            for rule in self.rules
        )
        matches = blobs.selectExpr("blob", f"inline(concat({rule_exprs}))").distinct()
        match_window = Window.partitionBy("blob", "rule").orderBy("place")
        end_offset = F.sum(F.col("gap") + F.col("size")).over(match_window)
        spans = matches.withColumn("end", end_offset).filter("counts")
        return spans.selectExpr("blob", "rule", "end - size AS start", "end")

    def _findings(self) -> DataFrame:
        rule_rank = F.array_position(self._versions(), F.col("rule")).cast("int")
        kind = F.element_at(F.lit([rule.kind for rule in self.rules]), rule_rank)
        finding = F.struct("start", rule_rank.alias("rank"), "end", kind.alias("kind"))
        sorted_findings = F.transform(
            F.array_sort(F.collect_set(finding)),
            lambda x: F.struct(
                *(x[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )
        findings_df = self._entries().filter("isnotnull(start)")
        return findings_df.groupBy("blob").agg(sorted_findings.alias("findings"))


def _steps(rule: Rule) -> Sql:
    """Build a SQL array of the rule's scan marker, then each match's length and preceding gap."""
    pattern = lit(rule.pattern)

    def build_struct(index: Sql, gap: Sql, length: Sql, should_record: Sql) -> Sql:
        return (
            f"named_struct('rule', {lit(rule.version)}, 'place', {index},"
            f" 'gap', {gap}, 'size', {length}, 'counts', {should_record})"
        )

    scan_marker = f"array({build_struct('-1', 'int(NULL)', 'int(NULL)', 'true')})"
    parts = (
        f"arrays_zip(split(text, {pattern}), regexp_extract_all(text, {pattern}, 0),"
        f" regexp_extract_all(text, {pattern}, {rule.group}))"
    )
    match = build_struct(
        "place",
        "length(one['0'])",
        "length(one['1'])",
        f"length(one['2']) >= {rule.min_length}",
    )
    matches = f"transform({parts}, (one, place) -> {match})"
    return f"if(text RLIKE {pattern}, concat({scan_marker}, {matches}), {scan_marker})"
