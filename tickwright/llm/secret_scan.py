"""Incremental credential scanning across all file versions, without rescanning identical content.

Texts are content-addressed by SHA-256 (the *blob*), and rules are identified by a digest of their
definition (the *version*). A ledger records the scanned (blob, version) pairs and their findings.
Each run scans only pairs missing from the ledger, then joins the findings to every path by blob.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tickwright.llm.arrays import Batches, iter_text_chunks
from tickwright.llm.corpus import join_aggregate
from tickwright.sources import storage
from tickwright.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for leftmost, non-overlapping matches with ``group`` length >= ``min_length``."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> int:
        """A digest of the rule definition that changes whenever its findings could change."""
        definition = repr(
            (self.kind, self.pattern, self.min_length, self.group)
        ).encode()
        return int.from_bytes(hashlib.sha256(definition).digest()[:8], signed=True)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end of each full match, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


# Credential assignments, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a specific, documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[\w+/=]{16,})*"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/:@]{6,}@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES

_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<bigint>, "
    "findings array<struct<rule_version: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_TYPE = pa.list_(
    pa.struct({name: pa.int64() for name in ("rule_version", "start", "end")})
)


@dataclass(frozen=True)
class ScanLedger:
    """An append-only table of scans with one directory per run. Stores offsets, never secrets."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the entries of all completed runs: blob, applied rule versions and findings."""
        run_paths = (
            f"{self.path}/{name}" for name in storage.list_folder(spark, self.path)
        )
        completed_paths = [
            run for run in run_paths if storage.exists(spark, f"{run}/_SUCCESS")
        ]
        if not completed_paths:
            return create_small_dataframe(spark, _LEDGER_SCHEMA)
        return spark.read.schema(_LEDGER_SCHEMA).parquet(*completed_paths)

    def append(self, entries: DataFrame) -> None:
        """Append a run. Readers ignore an interrupted run, so its blobs remain pending."""
        entries.write.parquet(f"{self.path}/run-{uuid.uuid4().hex}")


def scan_secrets(
    file_versions: DataFrame,
    ledger: ScanLedger,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Incrementally scan each row's ``text``, update the ledger and return the row's secrets.

    ``keys`` identify a file version, for example by repository, path and revision. The result has
    one row per input row, including duplicates and null keys: ``version`` (a struct of the keys),
    ``blob`` and ``secrets``, an array of (kind, start, end) sorted by start and then by position
    in ``rules``. Null texts are treated as empty, and texts are never truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    spark = file_versions.sparkSession
    text = coalesce(col("text").cast("string"), lit(""))
    hashed = file_versions.select(
        struct(*keys).alias("version"),
        xxhash64(*keys).alias("holder"),
        unhex(sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    blob_paths = storage.materialize(hashed.drop("text"), "blob-paths")
    rule_versions = lit(sorted({rule.version for rule in rules})).cast("array<bigint>")

    with storage.temporary_tables(spark, "secret-scan") as persist:
        pending = persist(
            _find_pending_scans(blob_paths, ledger.read(spark), rule_versions)
        )
        if not pending.isEmpty():
            # Include holder in the join key to avoid skew from heavily duplicated blobs.
            pending_texts = hashed.join(pending, ["blob", "holder"]).dropDuplicates(
                ["blob", "holder"]
            )
            ledger.append(
                pending_texts.drop("version").mapInArrow(
                    partial(_scan_batches, rules), _LEDGER_SCHEMA
                )
            )

    blob_secrets = _secrets_by_blob(ledger.read(spark), rules)
    secrets = coalesce("secrets", array()).alias("secrets")
    return join_aggregate(blob_paths, blob_secrets, "blob", "left").select(
        "version", "blob", secrets
    )


def _find_pending_scans(
    blob_paths: DataFrame, entries: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return each blob to scan, with its missing rule versions and one file version containing it."""
    applied_versions = flatten(collect_list("rule_versions")).alias("tried")
    missing_versions = array_except(rule_versions, coalesce("tried", array())).alias(
        "rule_versions"
    )
    return (
        blob_paths.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(entries.groupBy("blob").agg(applied_versions), "blob", "left")
        .select("blob", "holder", missing_versions)
        .where(size("rule_versions") > 0)
    )


def _scan_batches(rules: Sequence[SecretRule], batches: Batches) -> Batches:
    rules_by_version = {rule.version: rule for rule in rules}
    for chunk in iter_text_chunks(batches):
        findings = [
            [
                (version, *span)
                for version in versions
                for span in rules_by_version[version].spans(text)
            ]
            for text, versions in zip(
                chunk["text"].to_pylist(), chunk["rule_versions"].to_pylist()
            )
        ]
        scanned = chunk.select(["blob", "rule_versions"])
        yield scanned.append_column("findings", pa.array(findings, _FINDINGS_TYPE))


def _secrets_by_blob(entries: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Group the findings of ``rules`` by blob. Obsolete rule versions stay in the ledger unused."""
    active_rules = create_small_dataframe(
        entries.sparkSession,
        "rule_version bigint, rank int, kind string",
        *(
            {"rule_version": r.version, "rank": rules.index(r), "kind": r.kind}
            for r in rules
        ),
    )
    sorted_spans = sort_array(collect_set(struct("start", "rank", "end", "kind")))
    secrets = transform(
        sorted_spans,
        lambda span: struct(*(span[n].alias(n) for n in ("kind", "start", "end"))),
    )
    findings = entries.select("blob", inline("findings"))
    active_findings = findings.join(broadcast(active_rules), "rule_version")
    return active_findings.groupBy("blob").agg(secrets.alias("secrets"))
