"""Incrementally scan all file versions for secrets, once per distinct content and rule.

A *blob* is a text identified by its SHA-256 hash. A ledger table records which rule versions have
scanned each blob, along with their findings. Only (blob, rule version) pairs missing from the
ledger are scanned, so a new commit scans only its new blobs and a rule change reruns only that rule.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.llm.columns import temp_column_name, materialize, make_text_udf
from shelftrack.sources.store import StoredTable


@dataclass(frozen=True)
class Rule:
    """A regex detection rule for one kind of secret.

    Reports the leftmost matches of ``pattern`` whose ``group`` has at least ``min_length``
    characters. The pattern must behave identically in Python's ``re`` (ASCII mode) and RE2.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.min_length} {self.group} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each match as code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield match.span()


_ASSIGNMENT_PATTERN = (
    r"(?i)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, min_length=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("web_token", r"\beyJ[\w-]{8,500}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"://[\w.%+-]+:[\w.%+!$*~-]{3,}@"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
)

_FINDINGS_TYPE = "array<struct<rule:string,start:bigint,end:bigint>>"
_LEDGER_SCHEMA = {
    "blob": "binary",
    "rules": "array<string>",
    "findings": _FINDINGS_TYPE,
}
_SMALL_BLOB_COUNT = 20_000


class BlobLedger:
    """Scan state stored in a directory. Single-writer only; a failed scan leaves it unchanged."""

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        self.table = StoredTable(spark, path, _LEDGER_SCHEMA)
        self.rules = {rule.version: rule for rule in rules}

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Update the ledger from the ``text`` column and return the findings for each row.

        All rows are preserved, including duplicates, along with identifying columns such as path
        and commit. ``blob_id`` and ``findings`` are added, overwriting existing columns with those
        names, and ``text`` is dropped to avoid copying secrets. Each finding has a ``kind``, a
        ``start`` and an exclusive ``end`` in code points. Findings are sorted by start, then rule.

        Null text is treated as empty and has no findings. Empty input returns an empty result.
        Each text is scanned in full by a single task, regardless of its length.
        """
        self.update(versions_df)
        return self.findings(versions_df)

    def update(self, versions_df: DataFrame) -> int:
        """Scan new (blob, rule version) pairs and return the number of blobs scanned."""
        texts_df = versions_df.select(_blob_hash().alias("blob"), "text")
        entries_by_blob = self.table.read().groupBy("blob")
        scanned_df = entries_by_blob.agg(
            F.flatten(F.collect_list("rules")).alias("seen")
        )
        pending_rules = F.array_except(
            F.lit(list(self.rules)), F.coalesce("seen", F.array())
        )
        blobs_df = texts_df.select("blob").distinct().join(scanned_df, "blob", "left")
        pending_df = materialize(
            blobs_df.select("blob", pending_rules.alias("rules")).filter(
                F.size("rules") > 0
            )
        )
        n_pending = pending_df.count()
        if n_pending <= _SMALL_BLOB_COUNT:
            texts_df = texts_df.join(F.broadcast(pending_df), "blob", "left_semi")
        if n_pending:
            # Texts are deduplicated map-side, before the shuffle.
            to_scan_df = texts_df.dropDuplicates(["blob"]).join(pending_df, "blob")
            self.table.append(
                to_scan_df.select(
                    "blob", "rules", _scan_text(self.rules).alias("findings")
                )
            )
        return n_pending

    def findings(self, versions_df: DataFrame) -> DataFrame:
        """Look up each row's stored findings for the current rules, in the format of ``scan``."""
        kinds = F.lit([rule.kind for rule in self.rules.values()])
        rule_position = F.array_position(F.lit(list(self.rules)), F.col("rule")).cast(
            "int"
        )
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", rule_position.alias("turn"), "end"))
        )

        def format_finding(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["turn"]).alias("kind")
            return F.struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        blob_col = temp_column_name()
        findings_col = temp_column_name()
        findings_df = materialize(
            self.table.read()
            .select(F.col("blob").alias(blob_col), F.inline("findings"))
            .filter(rule_position > 0)
            .groupBy(blob_col)
            .agg(F.transform(sorted_findings, format_finding).alias(findings_col))
        )
        output_cols = {
            "blob_id": F.lower(F.hex(blob_col)),
            "findings": F.coalesce(findings_col, F.array()),
        }
        metadata_df = versions_df.withColumn(blob_col, _blob_hash()).drop("text")
        return (
            metadata_df.join(findings_df, blob_col, "left")
            .withColumns(output_cols)
            .drop(blob_col, findings_col)
        )


def _blob_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _scan_text(rules: dict[str, Rule]) -> Column:
    """Build a findings column by applying the versions in each row's ``rules`` to its ``text``."""

    def scan_batch(texts: pa.Array, pending_rules: pa.ListArray) -> dict:
        findings = [[] for _ in range(len(texts))]
        # Prefilter with RE2: most texts are clean, and it rejects them much faster than ``re``.
        combined_pattern = "|".join(
            f"(?:{rules[v].pattern})"
            for v in pending_rules.flatten().unique().to_pylist()
        )
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, combined_pattern)
        )
        candidates = texts.take(candidate_rows)
        rule_versions = pending_rules.take(candidate_rows).to_pylist()
        for version in sorted(set().union(*rule_versions)):
            rule = rules[version]
            match_indices = pc.indices_nonzero(
                pc.match_substring_regex(candidates, rule.pattern)
            )
            for i in match_indices.to_pylist():
                if version in rule_versions[i]:
                    spans = rule.spans(candidates[i].as_py())
                    findings[candidate_rows[i].as_py()] += [
                        (version, *span) for span in spans
                    ]
        return {"findings": findings}

    return make_text_udf(scan_batch, f"findings {_FINDINGS_TYPE}")("text", "rules")[
        "findings"
    ]
