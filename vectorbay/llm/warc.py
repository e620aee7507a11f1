"""WARC archives of web pages: written by Spark, read back in parallel splits.

A reader that starts anywhere in an archive can only look for the magic that
begins a record, and a payload or a header line, such as the one with the url,
may hold that magic too. So every place that looks like a record is a
candidate, with the offset that its declared length leads to. Following these offsets from the start of the file, in jumps of
doubling length, keeps the candidates that are records and drops the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorbay.operators.common import sized_broadcast
from vectorbay.session import reliable_checkpoint_dir

MAGIC = "WARC/1."  # the minor version follows
BREAK = "\r\n\r\n"  # after the header of a record and after the record


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's bytes: each 5 hexadecimal digits give 4 of base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(value: Column) -> Column:
    """A value that fits on a header line."""
    return F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\r\n]+", " ")


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to archives under ``path``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the smallest page_id is a response and the others revisit it without a
    body. Null html is an empty payload, a null url an empty one. A row
    without a page_id revisits like others but is never revisited; repeated
    rows of a response are responses too. ``date`` is the capture time that
    records carry.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"),
                        F.octet_length(payload).alias("bytes"))
    repeated = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                .where("n > 1 and first_id is not null").select("digest", "first_id"))
    rows = rows.join(sized_broadcast(repeated), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(BREAK))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"{MAGIC}1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), _line(F.col("page_id")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), _line(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), _line(F.col("first_id")), F.lit(">")))
        .otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(BREAK), block)
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def _field(header: Column, name: str, pattern: str) -> Column:
    found = F.regexp_extract(header, rf"(?i)\r\n{name}: *{pattern}", 1)
    return F.when(found != "", found)


def _record_columns(value: Column) -> dict[str, Column]:
    """What a record says and holds; ``value`` is the record after its magic."""
    header = F.substring_index(value, BREAK, 1)
    length = _field(header, "Content-Length", r"(\d+)").cast("bigint")
    block = F.substring(value, F.length(header) + 5, F.length(value))
    http = F.substring_index(block, BREAK, 1)
    body = F.substring(block, F.length(http) + 5, F.length(block) - F.length(http) - 8)  # less the final break
    kind = _field(header, "WARC-Type", r"(\w+)")
    response = kind == "response"
    return {
        "opens": value.rlike(r"^\d\r\n"), "declared": length,
        "header_bytes": F.when(F.octet_length(header) < F.octet_length(value), F.octet_length(header)),
        "record_id": _field(header, "WARC-Record-ID", r"<urn:page:([^>]*)>"), "record_type": kind,
        "refers_to": _field(header, "WARC-Refers-To", r"<urn:page:([^>]*)>"),
        "payload_bytes": F.when(response, F.octet_length(body).cast("bigint"))
        .otherwise(_field(http, "Content-Length", r"(\d+)").cast("bigint")),
        "payload_digest": F.when(response, base32_sha1(body))
        .otherwise(_field(header, "WARC-Payload-Digest", r"sha1:(\w+)")),
    }


def record_spans(sizes: np.ndarray, opens: np.ndarray, header_bytes: np.ndarray, declared: np.ndarray) -> np.ndarray:
    """Bytes that a record starting at each piece of an archive declares, -1 where none can start.

    A header that holds the magic is cut as well, so it ends in the first
    piece from its start on that has an end of a header (``header_bytes``,
    negative where there is none), and declares its length (``declared``,
    likewise) in one of the pieces up to there.
    """
    n = len(sizes)
    offsets = np.concatenate([[0], np.cumsum(sizes)])

    def next_known(values: np.ndarray) -> np.ndarray:
        return np.minimum.accumulate(np.where(values >= 0, np.arange(n), n)[::-1])[::-1]

    end, length = next_known(header_bytes), next_known(declared)
    known = opens & (end < n) & (length <= end)
    end, length = np.minimum(end, n - 1), np.minimum(length, n - 1)
    spans = offsets[end] - offsets[:-1] + len(MAGIC) + header_bytes[end] + declared[length] + 2 * len(BREAK)
    return np.where(known, spans, -1)


def chain_records(sizes: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces of an archive start a record, and how many pieces each of those takes.

    The archive was cut before every magic: ``sizes`` are the pieces' bytes
    and ``spans`` the bytes that a record starting there declares, negative
    where none can. Pointers from each piece to the one after its record are
    squared until they leave the file; what the first piece reaches is kept.
    """
    n = len(sizes)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    target = offsets[:-1] + spans
    jump = np.searchsorted(offsets, target)
    broken = (spans <= 0) | (jump > n) | (offsets[np.minimum(jump, n)] != target)
    following = np.where(broken, n, jump)
    following = np.append(following, n)
    parts = following[:-1] - np.arange(n)
    reached = np.zeros(n + 1, bool)
    reached[0] = True
    jump = following
    while (jump[:-1] < n).any():
        reached[jump[reached]] = True
        jump = jump[jump]
    reached[jump[reached]] = True
    return reached[:-1] & ~broken, parts


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index of the archives under ``path``, one row for each record.

    Returns the columns of a record's header and, for responses, the size
    and digest measured on the payload itself. Reading is split by bytes,
    not by file. Only a few numbers and ids of each candidate are gathered
    by file, and stored; a record that holds the magic once more is put together again
    from its pieces, which are found by their content. A file that isn't
    records from its first byte to its last, such as one cut short, is an error.
    """
    reliable_checkpoint_dir(spark)
    pieces = (spark.read.option("lineSep", MAGIC).text(path)
              .select("value", F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
                      F.xxhash64("value", F.octet_length("value")).alias("content")))
    fields = _record_columns(F.col("value"))
    shown = [c for c in fields if c not in ("opens", "declared", "header_bytes")]
    candidates = pieces.select("file", "block", "at", "content", (F.octet_length("value") + len(MAGIC)).alias("size"),
                               *[c.alias(n) for n, c in fields.items()])

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "at"])
        file, before = rows["file"].iloc[0], rows["size"].iloc[0] - len(MAGIC)
        if before:
            raise ValueError(f"{file} doesn't begin with a record")
        rows = rows.iloc[1:]  # nothing stands before the first magic
        sizes = rows["size"].to_numpy(np.int64)
        if len(sizes):
            sizes[-1] = max(sizes[-1], 1)
        numbers = [rows[c].fillna(-1).to_numpy(np.int64) for c in ("header_bytes", "declared")]
        starts, parts = chain_records(sizes, record_spans(sizes, rows["opens"].to_numpy(bool), *numbers))
        read = parts[starts].sum()
        if read < len(rows):
            raise ValueError(f"{file} has no whole record at byte {sizes[:read].sum()}")
        content = rows["content"].to_numpy()
        out = rows[starts].copy()
        out["pieces"] = [content[i:i + parts[i]] for i in np.flatnonzero(starts)]
        out["record"] = np.arange(len(out))
        return out[["file", "record", "pieces", *shown]]

    kinds = {f.name: f.dataType.simpleString() for f in candidates.schema}
    found = candidates.groupBy("file").applyInPandas(
        verify, ", ".join(["file string", "record bigint", "pieces array<bigint>", *[f"{c} {kinds[c]}" for c in shown]])).checkpoint()
    whole = found.where(F.size("pieces") == 1).select(*shown)
    parts = found.where(F.size("pieces") > 1).select("file", "record", F.posexplode("pieces").alias("nth", "content"))
    texts = pieces.join(sized_broadcast(parts.select("content").distinct()), "content", "left_semi").groupBy("content").agg(
        F.first("value").alias("value"))
    joined = (parts.join(texts, "content").groupBy("file", "record")
              .agg(F.sort_array(F.collect_list(F.struct("nth", "value"))).alias("p"))
              .select(F.array_join(F.transform("p", lambda p: p["value"]), MAGIC).alias("value")))
    again = _record_columns(F.col("value"))
    return whole.unionByName(joined.select(*[again[c].alias(c) for c in shown]))
