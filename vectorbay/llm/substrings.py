"""Removal of word runs that an earlier document holds too.

A run is ``window`` consecutive words. Comparing every document with every
other one is avoided by anchors: the smallest hash of the short word groups
inside a window. Equal windows have equal anchors, so a window can only
repeat where its anchor occurs in a second document. The text around such
anchors is cut into reference shards by anchor. A shard becomes a suffix
automaton whose states know the first document of their words; the same
text then streams through it, and the matching statistics tell for each
window which document held it first.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorbay.llm.automata import SuffixAutomaton
from vectorbay.llm.secret_scan import content_address

ANCHOR_WORDS = 5  # words in a hashed group
SHARD_WORDS = 20_000  # reference text in one automaton, unless one anchor has more
HOT_TEXTS = 4096  # an anchor in more texts than this is split by whole windows


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged; none for a null text."""
    return (text or "").encode("utf-8", "replace").split()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def group_hashes(tokens: list[bytes], size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    one = _mix(np.fromiter(map(crc32, tokens), np.uint64, len(tokens)) + np.uint64(1))
    out = np.zeros(max(0, len(tokens) - size + 1), np.uint64)
    for i in range(size):
        out = out * np.uint64(0x100000001B3) + one[i:i + len(out)]
    return _mix(out)


def anchors(tokens: list[bytes], window: int) -> np.ndarray:
    """The anchor of every window: the smallest hash of the word groups in it."""
    size = min(ANCHOR_WORDS, window)
    low, width, goal = group_hashes(tokens, size), 1, window - size + 1
    while width < goal and len(low):
        step = min(width, goal - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    return low.view(np.int64)


def segments(tokens: list[bytes], window: int, shared: np.ndarray,
             hot: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """(anchor, first word, text) of the runs of windows with one shared anchor.

    Windows of a hot anchor come one by one, under the hash of all their
    words: many documents hold such an anchor, each in other surroundings.
    """
    own = anchors(tokens, window)
    cut = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]])) if len(own) else np.zeros(1, int)
    runs = own[cut[:-1]]
    whole = None
    for i in np.flatnonzero(np.isin(runs, shared)):
        start, end = int(cut[i]), int(cut[i + 1])
        yield int(runs[i]), start, b" ".join(tokens[start:end + window - 1])
    for i in np.flatnonzero(np.isin(runs, hot)):
        whole = group_hashes(tokens, window).view(np.int64) if whole is None else whole
        for start in range(int(cut[i]), int(cut[i + 1])):
            yield int(whole[start]), start, b" ".join(tokens[start:start + window])


def first_holders(shard: list[tuple[bytes, int]], window: int) -> list[list[int]]:
    """For each (text, first document) of a shard, the first document of each of its windows."""
    automaton, texts = SuffixAutomaton(), [t.split() for t, _ in shard]
    for t in texts:
        automaton.add(t)
    found = [[state for state, size in automaton.matches(t, window) if size == window] for t in texts]
    first: dict[int, int] = {}
    for states, (_, doc) in zip(found, shard):
        for state in states:
            first[state] = min(doc, first.get(state, doc))
    return [[first[state] for state in states] for states in found]


def drop_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """All columns of ``docs`` with ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256``.

    Every word is removed that lies in a window whose words also occur in a
    document with a smaller doc_id, judged on the texts as given.
    ``kept_text`` joins the other words by one space; its digest is there for
    callers that need no text, which then isn't shuffled. A null text has no
    words. Rows without a doc_id keep theirs and remove nobody else's;
    repeated rows are equal and don't remove each other's. Columns of these
    names are replaced.

    Copies are merged first, by 128 bits of their text's SHA-256: each different text
    is searched once, for its first document; a later document with the same
    text loses every window.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text", "kept_sha256").withColumn(  # never null, or Spark adds filters that keep it from sharing a shuffle
        "_text", F.coalesce(F.substring(F.unhex(content_address()), 1, 16), F.lit(b"")))
    texts = docs.groupBy("_text").agg(F.min("doc_id").cast("bigint").alias("first_id"), F.first("text").alias("text"))
    # Two numbers a row, shuffled once for both uses below; equal filters let Spark see that they are the same.
    # The mark only brings anchors back to their text: two texts with one mark get each other's anchors as well,
    # which costs a little work and changes no result.
    mark = F.xxhash64("_text").alias("_mark")
    places = (texts.where("first_id is not null").select(mark, "text")
              .mapInArrow(_anchor_rows(window), "_mark bigint, anchor bigint")
              .where("anchor is not null and _mark is not null").repartition("anchor"))
    # A text has each of its anchors once. Reading a mark, never null, keeps the columns of both uses the same.
    shared = (places.groupBy("anchor").agg(F.count("*").alias("n"), F.max("_mark").alias("mark"))
              .where("n > 1 and mark is not null").select("anchor", (F.col("n") > HOT_TEXTS).alias("hot")))
    wanted = places.join(shared, "anchor").groupBy("_mark").agg(
        F.collect_set(F.when(~F.col("hot"), F.col("anchor"))).alias("some"),
        F.collect_set(F.when(F.col("hot"), F.col("anchor"))).alias("many"))
    wanted = wanted.join(docs.where("doc_id is not null").select(mark, "_text").distinct(), "_mark").drop("_mark")

    runs = (texts.join(wanted, "_text", "left").where("some is not null").select("_text", "first_id", "text", "some", "many")
            .mapInArrow(_run_rows(window), "_text binary, first_id bigint, anchor bigint, start bigint, run binary"))
    references = (runs.groupBy("anchor", "run").agg(F.min("first_id").alias("first"), F.max("first_id").alias("last"))
                  .repartition("anchor").sortWithinPartitions("anchor"))
    holders = references.mapInArrow(_holders(window), "anchor bigint, content bigint, firsts array<bigint>")
    repeats = F.filter(F.transform("firsts", lambda f, i: F.when(f < F.col("first_id"), F.col("start") + i)),
                       lambda at: at.isNotNull())
    covered = (runs.select("_text", "first_id", "anchor", F.xxhash64("run").alias("content"), "start")
               .join(holders, ["anchor", "content"]).select("_text", repeats.alias("at"))
               .where(F.size("at") > 0).groupBy("_text").agg(F.flatten(F.collect_list("at")).alias("repeats")))
    done = (texts.join(covered, "_text", "left").select("_text", "first_id", "text", "repeats")
            .mapInArrow(_kept_rows(window), "_text binary, first_id bigint, n_words bigint, n_removed bigint, "
                                            "kept string, kept_digest string, whole string, whole_digest string"))

    joined = docs.join(done, "_text")
    alone, first = F.col("doc_id").isNull(), F.col("doc_id") == F.col("first_id")
    copied = F.col("n_words") >= window  # in a later copy every window repeats
    return joined.select(
        *[c for c in docs.columns if c != "_text"], "n_words",
        F.when(alone, F.lit(0)).when(first, F.col("n_removed")).when(copied, F.col("n_words")).otherwise(F.lit(0))
        .cast("bigint").alias("n_removed"),
        F.when(alone, F.coalesce("whole", "kept")).when(first | ~copied, F.col("kept")).otherwise(F.lit(""))
        .alias("kept_text"),
        F.when(alone, F.coalesce("whole_digest", "kept_digest")).when(first | ~copied, F.col("kept_digest"))
        .otherwise(F.sha2(F.lit("").cast("binary"), 256)).alias("kept_sha256"))


def _anchor_rows(window: int):
    """(mark of the text, anchor) for every different anchor of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [np.unique(anchors(words(t.as_py()), window)) for t in b.column(1)]
            keys = np.repeat(b.column(0).to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.concatenate([np.empty(0, np.int64), *found]))], ["_mark", "anchor"])
    return run


def _run_rows(window: int):
    """The runs of every text around its shared anchors."""
    names = ["_text", "first_id", "anchor", "start", "run"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns: list[list] = [[], [], [], [], []]
            for digest, first, text, some, many in zip(*b.columns):
                rows = list(segments(words(text.as_py()), window, some.values.to_numpy(), many.values.to_numpy()))
                if rows:
                    for column, values in zip(columns, ([digest.as_py()] * len(rows), [first.as_py()] * len(rows),
                                                        *zip(*rows))):
                        column.extend(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.binary(), *[pa.int64()] * 3, pa.binary()])], names)
    return run


def _kept_rows(window: int):
    """Counts and kept words of every text, as its first document has them.

    ``whole`` holds all words where some are removed, for rows without an id.
    """
    names = ["_text", "first_id", "n_words", "n_removed", "kept", "kept_digest", "whole", "whole_digest"]
    kinds = [pa.int64()] * 2 + [pa.string()] * 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for first, text, starts in zip(b.column(1), b.column(2), b.column(3)):
                tokens = kept = words(text.as_py())
                whole = (None, None)
                if starts.is_valid:
                    stay = np.ones(len(tokens), bool)
                    for at in starts.values.to_numpy():
                        stay[at:at + window] = False
                    kept, whole = [t for t, s in zip(tokens, stay) if s], _with_digest(tokens)
                rows.append((len(tokens), len(tokens) - len(kept), *_with_digest(kept), *whole))
            if rows:
                found = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *found], names)
    return run


def _with_digest(tokens: list[bytes]) -> tuple[str, str]:
    data = b" ".join(tokens)
    return data.decode(), hashlib.sha256(data).hexdigest()


def _holders(window: int):
    """First holders shard by shard; rows come sorted by anchor, and a shard holds whole anchors.

    An anchor with one run only needs no automaton: all its windows were
    first in the run's first document.
    """
    def solve(rows: list[tuple]) -> pa.RecordBatch:
        runs_of = Counter(r[0] for r in rows)
        single = [r for r in rows if runs_of[r[0]] == 1 and r[2] < r[3]]
        several = [r for r in rows if runs_of[r[0]] > 1]
        firsts = [[r[2]] * (r[1].count(b" ") + 2 - window) for r in single]
        firsts += first_holders([(run, first) for _, run, first, _ in several], window)
        found = [(r[0], signed_hash(r[1]), f) for r, f in zip(single + several, firsts) if min(f) < r[3]]
        anchor, content, firsts = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(content, pa.int64()),
                                           pa.array(firsts, pa.list_(pa.int64()))], ["anchor", "content", "firsts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for b in batches:
            for row in zip(*[c.to_pylist() for c in b.columns]):
                if size >= SHARD_WORDS and row[0] != shard[-1][0]:
                    yield solve(shard)
                    shard, size = [], 0
                shard.append(row)
                size += row[1].count(b" ") + 1
        if shard:
            yield solve(shard)

    return run


def signed_hash(data: bytes) -> int:
    """The hash that Spark's xxhash64 gives for one binary value."""
    value = xxhash.xxh64_intdigest(data, 42)
    return value - (1 << 64) if value >> 63 else value
