"""Scanning the whole history of a corpus for secrets, each content once.

Every version of a text is named by the SHA-256 of its content. A ledger table
remembers which contents were scanned under which version of the rules, so a
run scans only pairs it hasn't seen, and findings are joined back to every path
that holds the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from attemptflow.llm.staging import staged

# Kind, pattern, and the shortest match (or group, where one is named) that counts.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""(?P<value>[A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 24),
    ("github", re.compile(r"gh[pousr]_[A-Za-z0-9]+"), 40),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 27),
)
KINDS = tuple(kind for kind, _, _ in RULES)


def rules_version(rules: tuple) -> str:
    """A name for ``rules`` that changes with every edit, so that contents are then scanned again."""
    parts = [(kind, pattern.pattern, pattern.flags, least) for kind, pattern, least in rules]
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


RULES_VERSION = rules_version(RULES)

FINDINGS = "blob string, spans array<struct<kind: string, start: long, end: long>>"
LEDGER = FINDINGS + ", rules string"


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, in code points, by start and then by kind as listed."""
    found = []
    for order, (kind, pattern, least) in enumerate(RULES):
        for m in pattern.finditer(text):
            value = m["value"] if "value" in pattern.groupindex else m[0]
            if len(value) >= least:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text or "")]
                 for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(spans, pa.list_(span))], ["blob", "spans"])


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger in ``ledger_dir``; an empty one where nothing was scanned yet."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger_dir)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER)


def scan_history(versions: DataFrame, ledger_dir: str, rules: str = RULES_VERSION) -> DataFrame:
    """Findings of every version of every path, scanning only contents not yet in the ledger.

    Takes ``path`` (any type) and ``text``, one row per historical version;
    other columns are ignored. Null text counts as empty, and repeated rows or
    contents are scanned once. New pairs of content and ``rules``, the version
    of the rules, are appended to the ledger, also those without findings. Returns one row per row of
    ``versions``: ``path``, ``blob`` (SHA-256 of the text) and ``spans``
    (kind, start, end in code points).
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = versions.select("path", text.alias("text")).withColumn("blob", F.sha2("text", 256))
    known = read_ledger(spark, ledger_dir).where(F.col("rules") == rules)
    contents = named.groupBy("blob").agg(F.first("text").alias("text"))
    unseen = contents.join(known.select("blob"), "blob", "left_anti")
    unseen.mapInArrow(_scan, FINDINGS).withColumn("rules", F.lit(rules)).write.mode("append").parquet(ledger_dir)
    # A run that was repeated after a failure may have left a pair twice.
    findings = staged(read_ledger(spark, ledger_dir).where(F.col("rules") == rules)
                      .dropDuplicates(["blob"]).select("blob", "spans"), "findings")
    return named.drop("text").join(findings, "blob", "left").select("path", "blob", "spans")
