"""Merkle manifests of datasets: one root digest for all rows, and a short proof for each of them.

Rows are leaves in a tree for each language, whose roots are leaves of one
more tree. Builders take aligned blocks of leaves and append every node to a
log when it is complete, which is postorder. The place of a node in the log
follows from its level and number alone, so a proof reads its siblings there
without any links between nodes. The tops of the blocks are the leaves of the
next round, until one node is left.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorbay.llm.schemas import extended
from vectorbay.operators.common import global_positions, sized_broadcast
from vectorbay.session import reliable_checkpoint_dir

FANOUT = 8  # children of a node
BLOCK_LEVELS = 4  # levels that a builder adds to a block of FANOUT ** BLOCK_LEVELS nodes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")  # columns under a leaf's digest, in this order

STEP = "struct<place:int,siblings:array<string>>"


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it, or ``-`` if null."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)).cast("binary"), 256)


def levels_above(size: int) -> int:
    """Levels between ``size`` nodes and their common root."""
    levels = 0
    while size > FANOUT ** levels:
        levels += 1
    return levels


def build_log(leaves: list[str], levels: int) -> list[str]:
    """Digests of a tree of ``levels`` levels over ``leaves``, in the order in which nodes are complete."""
    log, waiting = [], [[] for _ in range(levels)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        for children in waiting:
            children.append(node)
            if len(children) < FANOUT and number < len(leaves):
                break
            node = sha256("".join(children).encode()).hexdigest()
            log.append(node)
            children.clear()
    return log


def log_place(level: int, number: int, leaves: int) -> int:
    """Place in the log of node ``number`` of a level, in a tree over so many leaves.

    Before its last leaf come the leaves to the left and their complete
    subtrees; after it, one node of each level up to its own.
    """
    place = last = min((number + 1) * FANOUT ** level, leaves) - 1
    while last:
        last //= FANOUT
        place += last
    return place + level


def proof_steps(log: list[str], leaves: int, levels: int) -> list[list[dict]]:
    """For each leaf, the siblings on its way up and its own place among them."""
    ways = [[] for _ in range(leaves)]
    for level in range(levels):
        span = FANOUT ** level
        width = -(-leaves // span)
        for start in range(0, width, FANOUT):
            run = [log[log_place(level, n, leaves)] for n in range(start, min(start + FANOUT, width))]
            for place in range(len(run)):
                step = {"place": place, "siblings": run[:place] + run[place + 1:]}
                for leaf in range((start + place) * span, min((start + place + 1) * span, leaves)):
                    ways[leaf].append(step)
    return ways


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** BLOCK_LEVELS))


def log_segments(nodes: DataFrame) -> DataFrame:
    """``tree``, ``block``, ``size``, ``top`` and ``log`` for each block of (tree, place, size, digest).

    ``size`` is the number of the tree's nodes in this round.
    """

    most = BLOCK_LEVELS

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        log = build_log(table["digest"].to_pylist(), min(levels_above(size), most))
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "size": table["size"][:1],
                         "top": pa.array([log[-1]], pa.string()), "log": pa.array([log], pa.list_(pa.string()))})

    return _blocks(nodes.select("tree", "place", "size", "digest")).groupBy("tree", "block").applyInArrow(
        build, "tree string, block bigint, size bigint, top string, log array<string>")


def prove(nodes: DataFrame, segments: DataFrame, told: list[str]) -> DataFrame:
    """``nodes`` with ``proof``, their way up to the root, and the columns ``told`` of their segments.

    ``segments`` holds ``above``, the way up from the top of each segment.
    """

    most = BLOCK_LEVELS

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("place")
        right = right.slice(0, 1)
        above = right["above"][0].as_py()
        levels = min(levels_above(right["size"][0].as_py()), most)
        ways = proof_steps(right["log"][0].as_py(), left.num_rows, levels)
        steps = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))
        out = left.append_column("proof", pa.array([way + above for way in ways], steps))
        for name in told:
            out = out.append_column(name, pa.array([right[name][0].as_py()] * left.num_rows, pa.string()))
        return out

    nodes = _blocks(nodes)
    schema = extended(nodes.schema, ", ".join([f"proof array<{STEP}>"] + [f"{name} string" for name in told]))
    return nodes.groupBy("tree", "block").cogroup(segments.groupBy("tree", "block")).applyInArrow(
        run, schema).drop("block")


def _write_rounds(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Log segments of every round over ``nodes``, written under ``folder``, up to one node for each tree."""
    spark, rounds = nodes.sparkSession, []
    while True:
        path = f"{folder}/{len(rounds)}"
        log_segments(nodes).write.parquet(path)
        rounds.append(spark.read.parquet(path))
        if not rounds[-1].where("block > 0").limit(1).count():
            return rounds
        nodes = rounds[-1].select("tree", F.col("block").alias("place"), F.col("top").alias("digest"),
                                  F.ceil(F.col("size") / FANOUT ** BLOCK_LEVELS).alias("size"))


def _with_places(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their tree by ``order`` and the tree's ``size``."""
    placed = global_positions(nodes, [F.col(c) for c in order], ["tree"], out="place")
    sizes = nodes.groupBy(F.col("tree").alias("of")).agg(F.count("*").alias("size"))
    return placed.join(sized_broadcast(sizes), F.col("tree") == F.col("of")).drop("of")


def _ways_down(rounds: list[DataFrame], tops: DataFrame, told: list[str]) -> DataFrame:
    """First-round segments with ``above`` and ``told``, from those columns of the trees' tops."""
    known = tops
    for number in reversed(range(len(rounds))):
        here = rounds[number].join(known, ["tree", "block"])
        if not number:
            return here
        nodes = rounds[number - 1].select("tree", F.col("block").alias("place"))
        known = prove(nodes, here, told).select("tree", F.col("place").alias("block"),
                                                F.col("proof").alias("above"), *told)


def write_manifest(docs: DataFrame, folder: str) -> None:
    """Write the manifest of ``docs`` to the new ``folder``: leaves and the logs of both kinds of trees.

    Leaves stand in a tree for each lang (null has one too), by doc_id and
    then digest, so repeated rows are leaves of their own and a null doc_id
    comes first. Columns other than :data:`FIELDS` are left out. No rows give
    a manifest without a root.
    """
    spark = docs.sparkSession
    reliable_checkpoint_dir(spark)
    # a mark before each name keeps null apart from the empty one and before all others
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest")).checkpoint()
    _with_places(leaves, ["doc_id", "digest"]).write.parquet(f"{folder}/leaves")
    rounds = _write_rounds(spark.read.parquet(f"{folder}/leaves"), f"{folder}/langs")
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang_tree"), F.col("top").alias("digest"))
    _with_places(subroots, ["lang_tree"]).write.parquet(f"{folder}/subroots")
    _write_rounds(spark.read.parquet(f"{folder}/subroots"), f"{folder}/root")


def _read_rounds(spark: SparkSession, folder: str) -> list[DataFrame]:
    rounds = [spark.read.parquet(f"{folder}/0")]
    while rounds[-1].where("block > 0").limit(1).count():
        rounds.append(spark.read.parquet(f"{folder}/{len(rounds)}"))
    return rounds


def read_proofs(spark: SparkSession, folder: str, presented: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row in the manifest in ``folder``.

    ``proof`` lists, from the leaf up, the siblings of each node on the way
    and the node's place among them. With ``presented``, rows of the same
    columns as the documents, ``presented_leaf`` is the digest of the row with
    that doc_id: null without one, the smallest of several.
    """
    way = F.array().cast(f"array<{STEP}>").alias("above")
    upper = _read_rounds(spark, f"{folder}/root")
    tops = upper[-1].select("tree", "block", way, F.col("top").alias("root"))
    subroots = prove(spark.read.parquet(f"{folder}/subroots"), _ways_down(upper, tops, ["root"]), ["root"])
    tops = subroots.select(F.col("lang_tree").alias("tree"), F.lit(0).cast("bigint").alias("block"),
                           F.col("proof").alias("above"), F.col("digest").alias("subroot"), "root")
    segments = _ways_down(_read_rounds(spark, f"{folder}/langs"), tops, ["subroot", "root"])
    leaves = spark.read.parquet(f"{folder}/leaves").select("tree", "place", "doc_id", F.col("digest").alias("leaf"))
    shown = []
    if presented is not None:
        found = presented.groupBy(F.col("doc_id").alias("of")).agg(F.min(leaf_digest()).alias("presented_leaf"))
        leaves = leaves.join(found, leaves["doc_id"].eqNullSafe(found["of"]), "left").drop("of")
        shown = ["presented_leaf"]
    return prove(leaves, segments, ["subroot", "root"]).select("doc_id", "leaf", "subroot", "root", "proof", *shown)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings of ``proof`` give."""
    def up(node: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["place"])
        after = F.slice(step["siblings"], step["place"] + 1, F.lit(FANOUT))
        children = F.concat(F.array_join(before, ""), node, F.array_join(after, ""))
        return F.sha2(children.cast("binary"), 256)
    return F.aggregate(proof, leaf, up)
