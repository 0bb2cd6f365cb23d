"""Incremental secret scanning of document versions; each rule scans the same content only once.

A *blob* is a text identified by its SHA-256 hash. The ledger records which rule versions have
scanned which blobs and the offsets of their findings, but never the secrets themselves. Everything
runs in the JVM.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    inline,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from freightlake.llm.frames import (
    temp_column_name,
    materialize_to_scratch,
    text_or_empty,
)
from freightlake.llm.secret_rules import DEFAULT_RULES, SecretRule
from freightlake.operators.skew import fits_broadcast, skew_join
from freightlake.runtime.files import Folder

_LEDGER_ENTRY_SCHEMA = (
    "blob binary, rules array<string>,"
    " findings array<struct<rule: string, start: long, end: long>>"
)


class BlobLedger:
    """A directory with one Parquet table per scan, each committed by a single rename.

    *Versions* are rows with a ``text`` and any other columns, such as a path and a revision. Null
    text is treated as empty, and every row gets its own result, including duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("a ledger needs at least one rule")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules])

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` and scan, with the applied ``rules`` and ``findings``."""
        return self._read(*self._scans())

    def pending(self, versions: DataFrame) -> DataFrame:
        """Return each distinct ``blob`` that has pending ``rules``, with its ``text``.

        Hashes are checked against the ledger first. If the pending hashes fit within Spark's
        broadcast threshold, already scanned texts are filtered out before the shuffle.
        """
        blobs = versions.select(_blob_hash().alias("blob"), text_or_empty())
        if self._scans():
            pending_hashes = materialize_to_scratch(
                self._with_due_rules(blobs.select("blob").distinct()).select("blob")
            )
            if fits_broadcast(pending_hashes):
                blobs = blobs.join(broadcast(pending_hashes), "blob", "left_semi")
        # Spark deduplicates within each task before the shuffle, so frequent blobs cause no skew.
        rank = row_number().over(Window.partitionBy("blob").orderBy("blob"))
        return self._with_due_rules(
            blobs.withColumn("copy", rank).where("copy = 1").drop("copy")
        )

    def update(self, versions: DataFrame) -> DataFrame:
        """Scan new (blob, rule version) pairs and return their ledger entries."""
        staging_name = self._folder.draft_name()
        scan_name = f"scan-{uuid4().hex}"
        self._scan(self.pending(versions)).write.parquet(
            self._folder.child(staging_name)
        )
        self._folder.rename(staging_name, scan_name)
        return self._read(scan_name)

    def find(self, versions: DataFrame) -> DataFrame:
        """Update the ledger and return the versions with ``secrets`` in place of ``text``.

        ``secrets`` is an array of (``kind``, ``start``, ``end``) structs, sorted by start and then
        by rule order. Offsets are in code points, and ``end`` is exclusive.
        """
        self.update(versions)
        blob_col = temp_column_name()
        keyed = versions.withColumn(blob_col, _blob_hash()).drop("text", "secrets")
        spans = sort_array(collect_set(struct("start", "place", "end")))
        kinds = lit([rule.kind for rule in self._rules])

        def to_secret_struct(span: Column) -> Column:
            kind = element_at(kinds, span["place"]).alias("kind")
            return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

        findings = (
            self._findings().groupBy("blob").agg(transform(spans, to_secret_struct))
        )
        joined = skew_join(
            keyed,
            materialize_to_scratch(findings.toDF(blob_col, "secrets")),
            [blob_col],
            "left",
        )
        return joined.withColumn("secrets", coalesce("secrets", array())).drop(blob_col)

    def redact(self, versions: DataFrame, placeholder: str = "<SECRET>") -> DataFrame:
        """Update the ledger and replace the secrets in ``text`` with ``placeholder``.

        Overlapping or adjacent secrets share one placeholder. Texts without secrets, including
        nulls, are unchanged.
        """
        self.update(versions)
        blob_col = temp_column_name()
        spans_col = temp_column_name()
        clean_spans = materialize_to_scratch(
            self._harmless_stretches().toDF(blob_col, spans_col)
        )
        joined = skew_join(
            versions.withColumn(blob_col, _blob_hash()), clean_spans, [blob_col], "left"
        )
        redacted = array_join(_extract_spans(col(spans_col)), placeholder)
        text = when(col(spans_col).isNotNull(), redacted).otherwise(col("text"))
        return joined.withColumn("text", text).drop(blob_col, spans_col)

    def _scans(self) -> list[str]:
        return self._folder.names("scan-*")

    def _read(self, *scans: str) -> DataFrame:
        return self._spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(
            *map(self._folder.child, scans)
        )

    def _with_due_rules(self, blobs: DataFrame) -> DataFrame:
        """Add the pending ``rules`` to each distinct blob, dropping blobs that have none."""
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        pending = array_except(self._versions, coalesce("seen", array())).alias("rules")
        return (
            blobs.join(seen, "blob", "left")
            .select(*blobs.columns, pending)
            .where("size(rules) > 0")
        )

    def _scan(self, pending: DataFrame) -> DataFrame:
        """Apply each blob's pending ``rules`` and return ledger entries, with no extra shuffle."""
        matches = concat(*map(_find_rule_matches, self._rules))
        rows = pending.select(
            "blob", "rules", posexplode_outer(matches).alias("number", "match")
        )
        match_window = Window.partitionBy("blob", "match.rule").orderBy("number")
        rows = rows.withColumn("end", F.sum("match.advance").over(match_window))
        start = (col("end") - col("match.length")).alias("start")
        finding = when(col("match.counts"), struct("match.rule", start, "end"))
        return rows.groupBy("blob", "rules").agg(
            collect_list(finding).alias("findings")
        )

    def _findings(self) -> DataFrame:
        """Return the current rules' findings, with each rule's 1-based position as ``place``."""
        findings = self.entries().select("blob", inline("findings"))
        rule_position = array_position(self._versions, col("rule")).cast("int")
        return findings.withColumn("place", rule_position).where(col("place") > 0)

    def _harmless_stretches(self) -> DataFrame:
        """Return the sorted non-secret spans of each blob with secrets; the last has a null end."""
        preceding = Window.partitionBy("blob").orderBy("start", "end")
        preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
        findings = self._findings().withColumn("reached", F.max("end").over(preceding))
        gap = struct(zeroifnull("reached").alias("start"), col("start").alias("end"))
        follows_gap = col("reached").isNull() | (col("reached") < col("start"))
        tail_span = struct(
            F.max("end").alias("start"), lit(None).cast("long").alias("end")
        )
        gaps = sort_array(collect_list(when(follows_gap, gap)))
        return findings.groupBy("blob").agg(array_append(gaps, tail_span))


def _blob_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _extract_spans(spans: Column) -> Column:
    """Extract spans of ``text``, using fixed-width UTF-32 to avoid rescanning from the start."""

    def slice_span(utf32: Column, span: Column) -> Column:
        end = coalesce(4 * span["end"], length(utf32))
        span_bytes = substring(utf32, 4 * span["start"] + 1, end - 4 * span["start"])
        return decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32")

    # A lambda's argument is evaluated once. A column would be inlined into a downstream filter,
    # which would then re-encode the whole text for each span.
    encoded = array(encode(make_valid_utf8("text"), "UTF-32"))
    return transform(
        encoded, lambda utf32: transform(spans, lambda s: slice_span(utf32, s))
    )[0]


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return a pending rule's matches in order, each with its end relative to the previous end.

    Spark does not expose the offsets of all matches, so they are derived from the lengths of the
    matches and the gaps between them.
    """
    text, pattern = col("text"), lit(rule.pattern)
    matches = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, 1).alias("secret"),
    )

    def to_match_struct(match: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(match["secret"]).alias("length"),
            (length(match["secret"]) >= rule.min_length).alias("counts"),
        )

    should_scan = array_contains("rules", rule.version) & text.rlike(rule.pattern)
    return when(should_scan, transform(matches, to_match_struct)).otherwise(array())
