"""Incremental secret scanning across all file versions, without rescanning identical content.

A *blob* is a text identified by its SHA-256. A ledger table records the rule versions each blob has been scanned with,
along with their findings. A scan processes only the (blob, rule version) pairs missing from the ledger, then joins the
findings back to every row with that blob. Only built-in Spark SQL functions are used.
"""

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frames import sanitize_text
from starmart.operators.joins import lookup
from starmart.sources.stores import TableStore

_SPANS_TYPE = "array<struct<kind:string, start:bigint, end:bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping matches are secrets. It must never match the empty string.

    A match whose ``group`` has fewer than ``min_length`` characters is discarded, but still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that an edited rule is reapplied to all blobs."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format: PEM private keys, JSON web tokens, and a user and password inside a URL.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=]*+(?:-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)"),
)


class CachedSecretScanner:
    """Scans texts with ``rules`` and caches the results in the ledger table ``name`` of ``tables``.

    A ledger row holds a blob, the rule versions applied in one scan, and all their findings. Each row is
    self-contained, so an interrupted scan is safe to rerun.
    """

    def __init__(
        self,
        tables: TableStore,
        rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
        name: str = "ledger",
    ):
        self._tables = tables
        self._rules = tuple(rules)
        self._name = name

    def scan(self, file_versions: DataFrame, text_col: str = "text") -> DataFrame:
        """Update the ledger and return the input with ``blob`` and ``secrets`` columns added.

        ``text_col`` is the column to scan. Other columns, such as path and revision, pass through even when null, but
        existing ``blob`` and ``secrets`` columns are overwritten. Secrets are ``(kind, start, end)`` spans in code
        points, end exclusive, sorted by start and then by rule order. Texts are never truncated; null and empty texts
        have no secrets. Duplicate rows are preserved, and empty input produces empty output.
        """
        self._tables.append(
            self._name, self._scanned(self.unseen(file_versions, text_col))
        )
        joined = lookup(
            file_versions.withColumn("blob", _content_hash(text_col)).drop("secrets"),
            self._secrets(),
            "blob",
            "secrets",
        )
        return joined.withColumn(
            "secrets", F.coalesce("secrets", F.array().cast(_SPANS_TYPE))
        )

    def unseen(self, file_versions: DataFrame, text_col: str = "text") -> DataFrame:
        """Return one row per ``blob`` that needs scanning, with its ``text`` and missing ``rule_versions``."""
        blobs = file_versions.select(
            _content_hash(text_col).alias("blob"), sanitize_text(text_col).alias("text")
        ).dropDuplicates(["blob"])
        missing_versions = F.lit([rule.version for rule in self._rules])
        if self._tables.exists(self._name):
            scanned_versions = F.flatten(F.collect_list("rule_versions")).alias("seen")
            blobs = blobs.join(
                self._tables.read(self._name).groupBy("blob").agg(scanned_versions),
                "blob",
                "left",
            )
            missing_versions = F.array_except(
                missing_versions, F.coalesce("seen", F.array())
            )
        return blobs.select(
            "blob", "text", missing_versions.alias("rule_versions")
        ).where(F.size("rule_versions") > 0)

    def _scanned(self, pending_blobs: DataFrame) -> DataFrame:
        """Scan the pending blobs and return their ledger rows.

        The window and the aggregation reuse the existing partitioning by blob, which avoids another shuffle.
        """
        all_matches = F.flatten(
            F.array_compact(F.array(*map(_match_and_gap_lengths, self._rules)))
        )
        matches = pending_blobs.select(
            "blob", "rule_versions", F.inline_outer(all_matches)
        )
        cumulative_window = (
            Window.partitionBy("blob", "version")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = matches.withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        finding = F.struct(
            "version", "kind", (F.col("end") - F.col("length")).alias("start"), "end"
        )
        findings = F.collect_list(F.when(F.col("counts"), finding)).alias("findings")
        return with_offsets.groupBy("blob", "rule_versions").agg(findings)

    def _secrets(self) -> DataFrame:
        """Return the sorted findings of the current rules for each blob that has any."""
        rule_versions = F.lit([rule.version for rule in self._rules])
        findings = self._tables.read(self._name).select("blob", F.inline("findings"))
        current_findings = findings.withColumn(
            "rule", F.array_position(rule_versions, F.col("version"))
        ).where(F.col("rule") > 0)
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "rule", "kind", "end"))
        )
        spans = F.transform(
            sorted_findings,
            lambda span: F.struct(span["kind"], span["start"], span["end"]),
        )
        return current_findings.groupBy("blob").agg(
            spans.cast(_SPANS_TYPE).alias("secrets")
        )


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace spans with ``mask``, merging overlapping or adjacent ones. Text without spans is unchanged.

    In text with spans, each malformed byte sequence becomes U+FFFD, matching how the scan computed the offsets.
    """
    valid_text = F.make_valid_utf8(text)
    # With starts and ends sorted separately, the gap between an end and the next start is outside every span.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.concat(F.sort_array(spans["start"]), F.array(F.length(valid_text)))

    def join_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = F.substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            decoded = F.decode(
                F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32"
            )
            return F.when(
                (start < end) | (end == 0) | (4 * start == F.length(utf32_bytes)),
                decoded,
            )

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), mask)

    # UTF-32 is fixed-width, which allows random access by offset. Wrapping it in an array makes Spark encode only once.
    return F.when(
        F.size(spans) > 0,
        F.transform(F.array(F.encode(valid_text, "UTF-32")), join_gaps)[0],
    ).otherwise(text)


def _content_hash(text_col: str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text_col), 256))


def _match_and_gap_lengths(rule: SecretRule) -> Column:
    """Return the length of each match and of the gap before it. Their running sum gives the match offsets.

    The result is null if the rule was already applied to the blob or does not match.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("version"),
            F.lit(rule.kind).alias("kind"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("counts"),
        )

    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(
        is_pending & text.rlike(rule.pattern), F.transform(parts, to_match_struct)
    )
