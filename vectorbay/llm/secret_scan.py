"""Secret scanning with a ledger of scanned contents.

Every text version is addressed by the SHA-256 of its content. A ledger
table keeps the findings per content and rule version; a run scans only the
contents that its rule version has not seen, appends their findings and
joins the ledger back to every document that holds the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorbay.llm.schemas import set_aside

# A private key runs from its BEGIN line to its END line. Where that is missing, the key is the base64 that
# follows: long runs with the shorter one after them, or lines that hold nothing else.
GAP = r"(?:\s|\\[nrt])*+"  # line breaks may be written as escapes
LAST = r"[A-Za-z0-9+/=]++(?:(?<==)|(?=[\x20\t]*+(?:[\r\n\\\"']|\Z)))"  # padded, or up to the end of its line
BODY_TO_END = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
BODY_ALONE = (rf"(?:{GAP}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
              rf"(?:(?:{GAP}[A-Za-z0-9+/=]{{40,}}+)++(?:\x20[A-Za-z0-9+/=]++|{GAP}{LAST})?+|(?:{GAP}{LAST})*+)")

RULE_VERSION = "2"  # raise it when RULES change, so that known contents are scanned again
# Kinds of secrets in order, each with its pattern and the least length of the group that holds the value.
RULES = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "private_key": (rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{BODY_TO_END}|{BODY_ALONE})", 0, 1),
    "web_token": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1),
}
KINDS = list(RULES)
COMPILED = [(kind, re.compile(pattern), group, least) for kind, (pattern, group, least) in RULES.items()]
FINDING = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, rank of the kind, kind, end) of every secret in code points, by start, then kind."""
    if not text:
        return []
    found = []
    assigns = ":" in text or "=" in text
    for rank, (kind, pattern, group, least) in enumerate(COMPILED):
        if kind == "assign" and not assigns:
            continue  # no assignment without its sign
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = [[{"kind": k, "start": s, "end": e} for s, _, k, e in find_secrets(t.as_py())]
                 for t in b.column("text")]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([b.column("blob"), pa.array(found, kind)], ["blob", "findings"])


def content_address():
    """SHA-256 of a text's UTF-8 bytes; a null text has the address of an empty one."""
    return F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)


def ledger_table(spark, ledger_dir: str) -> DataFrame:
    """The ledger in ``ledger_dir``: one row per content and rule version with its findings."""
    return spark.read.schema(f"blob string, findings {FINDING}, rule_version string").parquet(ledger_dir)


def update_ledger(docs: DataFrame, ledger_dir: str, rule_version: str = RULE_VERSION) -> None:
    """Scan the contents that ``ledger_dir`` has not seen under ``rule_version`` and append them.

    ``ledger_dir`` must exist as a ledger or not at all. Copies of a text
    are merged before the shuffle, so a text that fills a third of the
    rows is moved once per task and scanned once.
    """
    spark = docs.sparkSession
    blobs = docs.select(content_address().alias("blob"), "text").groupBy("blob").agg(F.first("text").alias("text"))
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger_dir)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        seen = ledger_table(spark, ledger_dir).where(F.col("rule_version") == rule_version).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    (blobs.mapInArrow(_scan, f"blob string, findings {FINDING}")
     .withColumn("rule_version", F.lit(rule_version)).write.mode("append").parquet(ledger_dir))


def scan_secrets(docs: DataFrame, ledger_dir: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """All columns of ``docs`` and ``findings``, the secrets of the whole text.

    Brings the ledger up to date first. Null and empty texts have no
    findings; rows with a null or repeated id each get their own. A column
    named ``findings`` is replaced.
    """
    update_ledger(docs, ledger_dir, rule_version)
    known = (ledger_table(docs.sparkSession, ledger_dir)
             .where((F.col("rule_version") == rule_version) & (F.size("findings") > 0))
             .groupBy("blob").agg(F.first("findings").alias("findings"))
             .select(F.col("blob").alias("_blob"), "findings"))
    docs = docs.drop("findings")
    return (docs.withColumn("_blob", content_address()).join(known, "_blob", "left")
            .select(*docs.columns, F.coalesce("findings", F.array().cast(FINDING)).alias("findings")))


def redact_secrets(docs: DataFrame, ledger_dir: str, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; other texts stay as they are."""
    own = set_aside(docs)
    at, columns = own.columns.index("text"), own.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [_mask(t.as_py(), f.as_py(), mask) if len(f) else t.as_py()
                     for t, f in zip(b.column(at), b.column(len(columns)))]
            done = list(b.columns[:len(columns)])
            done[at] = pa.array(texts, b.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(done, names=columns)

    found = scan_secrets(own, ledger_dir).select(*columns, "findings")
    return found.mapInArrow(run, own.schema).toDF(*docs.columns)


def _mask(text: str, findings: list[dict], mask: str) -> str:
    parts, at = [], 0
    for f in findings:
        if f["start"] >= at:
            parts += [text[at:f["start"]], mask]
        at = max(at, f["end"])
    return "".join([*parts, text[at:]])
