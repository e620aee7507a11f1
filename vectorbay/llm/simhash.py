"""SimHash fingerprints and the groups of documents whose fingerprints are close.

Candidates for a link share all but a few blocks of their bits, so they meet
in a bucket; a bucket's distinct fingerprints differ in its free bits only,
which bounds its size. Inside a bucket, fingerprints are sorted by their
Gray rank, so neighbours differ in few bits. Runs of neighbours form the
nodes of a tree; a node keeps the bits that all fingerprints below it share.
Two nodes whose shared bits differ in too many places are dropped with all
that lies below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorbay.llm.components import connected_components
from vectorbay.llm.schemas import extended, set_aside
from vectorbay.session import reliable_checkpoint_dir

HASH_SEED = 42
FANOUT = 8  # children of an index node
FRONTIER = 1 << 19  # node pairs compared at a time


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Words stand between ASCII white space and capitals A-Z count as small
    letters. A text of fewer words than a shingle is one shingle; one
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size, digest = min(shingle, len(words)), xxhash.xxh64_intdigest
    hashes = [digest(joined[a:z], HASH_SEED)
              for a, z in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], dtype=">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """All columns of ``docs`` and ``fingerprint`` as a signed 64-bit integer, replacing one of that name."""
    docs = docs.drop("fingerprint")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in b.column(at)], dtype=np.uint64)
            yield b.append_column("fingerprint", pa.array(prints.view(np.int64)))

    return docs.mapInArrow(run, extended(docs.schema, "fingerprint bigint"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the Gray code sequence."""
    out = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


def _levels(prints: np.ndarray, bucket: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index levels from the fingerprints up to one node for each bucket: (value, shared bits, first child)."""
    levels = [(prints, np.full(len(prints), ~np.uint64(0)), np.arange(len(prints) + 1))]
    low, high = prints, prints
    while len(np.unique(bucket)) < len(bucket):
        heads = np.concatenate([[True], bucket[1:] != bucket[:-1]])
        place = np.arange(len(bucket)) - np.flatnonzero(heads)[np.cumsum(heads) - 1]
        starts = np.flatnonzero(place % FANOUT == 0)
        low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
        levels.append((low, ~(low ^ high), np.concatenate([starts, [len(bucket)]])))
        bucket = bucket[starts]
    return levels


def close_pairs(prints: np.ndarray, bucket: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of fingerprints in one bucket that differ in at most ``distance`` bits.

    Both arrays are sorted by bucket, then Gray rank.
    """
    levels = _levels(prints, bucket)
    roots = np.arange(len(levels[-1][0]))
    work = [(len(levels) - 1, roots, roots)]
    while work:
        level, a, b = work.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            work += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        value, shared, first = levels[level]
        near = np.bitwise_count((value[a] ^ value[b]) & shared[a] & shared[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            apart = a < b
            yield a[apart], b[apart]
            continue
        wide, high = first[a + 1] - first[a], first[b + 1] - first[b]
        total = wide * high
        pair = np.repeat(np.arange(len(a)), total)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(total) - total, total)
        left, right = first[a][pair] + nth // high[pair], first[b][pair] + nth % high[pair]
        ordered = left <= right
        work.append((level - 1, left[ordered], right[ordered]))


def forest(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest connected position of each of ``size`` positions."""
    root = np.arange(size)
    for a, b in pairs:
        while len(a):
            ra, rb = root[a], root[b]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    return root


def _masks(distance: int) -> list[int]:
    """Masks of which any two fingerprints within ``distance`` bits agree on at least one."""
    blocks = distance + 4
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (z - a)) - 1) << a for a, z in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Edges (``a``, ``b``) that connect the fingerprints within ``distance`` bits of each other.

    Takes distinct values in a column ``fingerprint``. Every link is found,
    but a bucket returns only enough edges to connect what is linked in it,
    so a large group of near copies gives as many edges as members. Buckets
    hold at most 2 to the power of their free bits.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for i, m in enumerate(_masks(distance))])
    buckets = (prints.select("fingerprint", F.explode(keys).alias("k")).select("k.mask", "k.key", "fingerprint")
               .repartition("mask", "key").sortWithinPartitions("mask", "key"))

    def edges(mask: np.ndarray, key: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        heads = np.concatenate([[True], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
        bucket = np.cumsum(heads)
        shared = np.bincount(bucket)[bucket] > 1
        bucket, values = bucket[shared], values[shared].view(np.uint64)
        order = np.lexsort((gray_rank(values), bucket))
        bucket, values = bucket[order], values[order]
        root = forest(len(values), close_pairs(values, bucket, distance)) if len(values) else np.arange(0)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)),
                                           pa.array(values[root[linked]].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, t) for t in (np.int32, np.int64, np.int64)]
        for b in batches:
            rows = [np.concatenate([r, c.to_numpy(zero_copy_only=False)]) for r, c in zip(rest, b.columns)]
            if not len(rows[0]):
                continue
            last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            cut = int(np.argmax(last))  # the last bucket may go on in the next batch
            rest = [r[cut:] for r in rows]
            if cut:
                yield edges(*[r[:cut] for r in rows])
        if len(rest[0]):
            yield edges(*rest)

    return buckets.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(marked: DataFrame, distance: int = 2) -> DataFrame:
    """All columns of ``marked`` with ``component`` and ``component_id``.

    ``marked`` holds doc_id and fingerprint; it is read twice, so store it
    first where it is narrow. Documents whose fingerprints differ in at most
    ``distance`` bits are linked. ``component`` is one fingerprint for all
    that links connect and ``component_id`` the smallest doc_id among them.
    Repeated rows share both; a null doc_id is never the smallest, and a
    component of such rows alone has a null id.
    """
    reliable_checkpoint_dir(marked.sparkSession)
    marked = marked.drop("component", "component_id")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(link_fingerprints(prints, distance))
    named = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "component").select("fingerprint", "component", "component_id")
    return marked.join(members, "fingerprint").select(*marked.columns, "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies, that of the smallest doc_id.

    Groups are reduced in every task before the shuffle, so a very large
    group is no single task's work.
    """
    own = set_aside(docs)
    grouped = near_duplicates(add_fingerprints(own, shingle), distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    row = F.min_by(F.struct(*own.columns), order)
    return grouped.groupBy("component").agg(row.alias("row")).select("row.*").toDF(*docs.columns)
