"""Secret scanning that reads each content once per version of the rules.

A repository of texts holds the same content under many paths and in many
historical versions. Contents are addressed by their hash; a ledger records
the findings of every pair of content and rule version, so a run scans only
pairs not seen before and joins findings back to all paths.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text as tx
from creditlens.session import checkpoint_root

#: A private key up to its END line, or where that is missing, its header lines and the lines of base64 that follow.
PRIVATE_KEY = (r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----(?:(?:(?!-----BEGIN )[\s\S])*?-----END \1PRIVATE KEY-----"
               r"|(?:\s*\n[ \t]*[A-Za-z][A-Za-z0-9-]*:[^\n]*)*(?:\s*\n[ \t]*[A-Za-z0-9+/]+={0,2}(?=[ \t]*(?:\r?\n|\Z)))*)")
#: Kind, pattern, group that is measured and its least length. Findings are listed in this order where they start together.
RULES = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", PRIVATE_KEY, 0, 1),
    ("code_host", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
]
BASE_KINDS = ["assign", "access", "hex"]
RULE_VERSION = "2"
FINDINGS = "array<struct<start: int, kind: string, end: int>>"
LEDGER = f"blob binary, rules string, findings {FINDINGS}"


def _scanners() -> list[tuple[str, re.Pattern, int, int]]:
    return [(kind, re.compile(pattern, re.ASCII | (re.IGNORECASE if kind == "assign" else 0)), group, least)
            for kind, pattern, group, least in RULES]


def scan(texts: pa.Array) -> list[pa.Array]:
    """Findings of each text: kind, start and end in code points (end excluded), by start."""
    scanners, out = _scanners(), []
    order = {kind: i for i, (kind, *_) in enumerate(RULES)}
    for text in texts.to_pylist():
        found = [(m.start(), kind, m.end()) for kind, pattern, group, least in scanners
                 for m in pattern.finditer(text or "") if m.end(group) - m.start(group) >= least]
        found.sort(key=lambda f: (f[0], order[f[1]]))
        out.append([{"start": start, "kind": kind, "end": end} for start, kind, end in found])
    kind = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
    return [pa.array(out, pa.list_(kind))]


def scan_new(versions: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Scan the contents of ``versions`` that the ledger lacks, and return every row's findings.

    ``versions`` holds one row per path and version; a null text counts as an
    empty one. ``ledger`` is a folder on shared storage that only one run at a
    time may extend; it is created by the first. Returns the rows of
    ``versions`` as ``row``, with ``blob`` (SHA-256 of the content) and
    ``findings``. A run that fails leaves the ledger as it was.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    blob = F.unhex(F.sha2(content, 256))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULE_VERSION)
    # Copies are folded before the shuffle, so a content filed under a third of all paths travels once per task.
    unseen = (versions.select(blob.alias("blob"), content.alias("text")).dropDuplicates(["blob"])
              .join(known.select("blob"), "blob", "left_anti"))
    scanned = tx.annotate(unseen, scan, f"findings {FINDINGS}", ["blob"])
    scanned.select("row.blob", F.lit(RULE_VERSION).alias("rules"), "findings").write.mode("append").parquet(ledger)
    rows = versions.select(F.struct("*").alias("row"), blob.alias("blob"))
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULE_VERSION)
    return rows.join(known.select("blob", "findings"), "blob")


def _redacted(texts: pa.Array, findings: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts.to_pylist(), findings.to_pylist()):
        at, kept = 0, []
        for span in spans or ():
            if span["end"] > at:
                kept += [text[at:max(at, span["start"])], "[secret]" if span["start"] >= at else ""]
                at = span["end"]
        out.append(text if text is None else "".join([*kept, text[at:]]))
    return pa.array(out, pa.string())


def redact(documents: DataFrame, ledger: str) -> DataFrame:
    """The documents with every secret replaced by a placeholder."""
    found = scan_new(documents, ledger)
    text = F.when(F.size("findings") > 0, F.arrow_udf(_redacted, "string")("row.text", "findings")).otherwise(
        F.col("row.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def new_ledger(spark: SparkSession) -> str:
    """A ledger folder of its own in the shared checkpoint folder, for a single run."""
    return f"{checkpoint_root(spark)}/secret-ledger-{uuid.uuid4().hex}"


def _listed(findings):
    return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document: counts per kind and the place of each."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = scan_new(documents, new_ledger(spark))
    kinds = F.col("findings.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    base = F.filter("findings", lambda f: f["kind"].isin(BASE_KINDS))
    return found.select("row.doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("findings")).alias("spans"))
