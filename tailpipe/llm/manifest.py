"""A hash tree over a dataset's rows, with a proof for each row that it belongs to the dataset.

The tree is worked through in the order of its nodes' labels (level, place), as
in time-forward processing: a node takes its children's digests from a priority
queue and sends its own to its parent's label.  Then the labels are swept in
reverse, and each node sends its children the part of the proof that they share.

The queue is external.  Labels that lie within one block of leaves are served
in memory by the task that has the block; digests for nodes above the blocks
travel by shuffle, keyed by label, and are the leaves of the next round.  A
round goes up as many levels as a block has, so 10^11 rows take four rounds.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailpipe.session import ship_package, write_once
from tailpipe.sources.tables import read_table

FAN_OUT = 8
#: Levels that one task works through at a time, above a block of 4,096 leaves.
BLOCK_LEVELS = 4

#: A proof has a step for each level: the digests before and after the row's own in the hashed run.
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
PROVED = [T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()), T.StructField("proof", PROOF)]

Label = tuple[int, int]


def digest_of(*values: Column) -> Column:
    """SHA-256 of a row's values: for each its length in bytes, a colon and the value, or a dash if it is null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def _levels(size: int, most: int) -> int:
    """Levels above the leaves of a tree of this size, or of one block of it."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def forward(leaves: list[str], levels: int) -> dict[Label, str]:
    """The digest of every node above some leaves, computed in the order of the labels."""
    digests: dict[Label, str] = {(0, i): leaf for i, leaf in enumerate(leaves)}
    queue: list[tuple[int, int, int, str]] = []

    def send(label: Label) -> None:
        level, place = label
        if level < levels:
            heappush(queue, (level + 1, place // FAN_OUT, place, digests[label]))

    for label in list(digests):
        send(label)
    while queue:
        label, received = queue[0][:2], []
        while queue and queue[0][:2] == label:
            received.append(heappop(queue)[3])
        digests[label] = sha256("".join(received).encode()).hexdigest()
        send(label)
    return digests


def backward(digests: dict[Label, str], top: Label, above: list[dict[str, str]]) -> list[list[dict[str, str]]]:
    """The proof of every leaf, from the top's proof down."""
    queue = [(-top[0], top[1], above)]
    proofs = []
    while queue:
        level, place, proof = heappop(queue)
        if level == 0:
            proofs.append(proof)
            continue
        children = [(-level - 1, i) for i in range(place * FAN_OUT, (place + 1) * FAN_OUT)]
        run = [digests[c] for c in children if c in digests]
        for i in range(len(run)):
            step = {"before": "".join(run[:i]), "after": "".join(run[i + 1 :])}
            heappush(queue, (level + 1, children[i][1], [step, *proof]))
    return proofs


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` in order, from 0 in ``place``, with their count in ``size``.

    The rows are cut into ranges of the order and written; so a tree with most
    of the rows is spread over many ranges, and the ranges stay as they are.
    """
    keys = [F.col(c).asc_nulls_first() for c in ["tree", *order]]
    ranged = rows.withColumn("nth", F.monotonically_increasing_id()).repartitionByRange(*keys, "nth").sortWithinPartitions(*keys, "nth")
    ranged = write_once(ranged.withColumn("nth", F.monotonically_increasing_id()), "manifest")
    # The id has the number of the range above 33 bits for the row.
    ranged = ranged.withColumn("range", F.shiftright("nth", 33))
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("nth").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "range", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    placed = ranged.join(counts, ["tree", "range"]).withColumn("place", F.col("before") + F.col("nth") - F.col("first"))
    return placed.drop("range", "nth", "first", "before")


def _proved(nodes: DataFrame, joined: bool, block_levels: int) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to nodes with ``tree``, ``place``, ``size`` and ``digest``.

    ``subroot`` is the top of the node's own tree.  With ``joined``, the tops are
    in turn the leaves of one tree, in the order of ``tree``.
    """
    leaves = FAN_OUT**block_levels
    nodes = nodes.withColumn("block", F.floor(F.col("place") / leaves))

    def rise(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = _levels(table["size"][0].as_py(), block_levels)
        top = forward(table["digest"].to_pylist(), levels)[levels, 0]
        first = table.slice(0, 1)
        size = -(-first["size"][0].as_py() // leaves)
        return pa.table({"tree": first["tree"], "place": first["block"], "size": pa.array([size], pa.int64()), "digest": [top]})

    tops = write_once(nodes.groupBy("tree", "block").applyInArrow(rise, "tree string, place long, size long, digest string"), "manifest")
    if not tops.where("size > 1").isEmpty():
        above = _proved(tops, joined, block_levels)
    elif joined:
        over = tops.select(F.lit("").alias("tree"), F.col("tree").alias("own"), "digest")
        above = _proved(_placed(over, ["own"]), False, block_levels)
        above = above.select(F.col("own").alias("tree"), F.lit(0).alias("place"), F.col("digest").alias("subroot"), "root", "proof")
    else:
        above = tops.select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    above = above.select("tree", F.col("place").cast("long").alias("block"), "subroot", "root", "proof")
    kept = [f for f in nodes.schema.fields if f.name not in ("size", "block")]

    def fall(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = _levels(table["size"][0].as_py(), block_levels)
        top = above.to_pylist()[0]
        proofs = backward(forward(table["digest"].to_pylist(), levels), (levels, 0), top["proof"])
        out = {f.name: table[f.name] for f in kept}
        out |= {c: pa.array([top[c]] * len(table), pa.string()) for c in ("subroot", "root")}
        return pa.table(out | {"proof": pa.array(proofs, pa.list_(STEP))})

    blocks = nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    return blocks.applyInArrow(fall, T.StructType(kept + PROVED))


def row_proofs(leaves: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the hash tree over rows that have a digest, and prove each row.

    Each group has a tree of its own, over its rows in the order of the key;
    the groups' tops, null first and then in byte order, are the leaves of the
    tree above them.  A tree hashes runs of eight nodes, the last one shorter,
    until one node remains, so a single leaf is its own top.

    Adds ``subroot`` (the group's top), ``root`` and ``proof``, in place of
    columns with these names; :func:`folded` checks a proof.  The key must be a
    type that can be ordered; nulls come first, and rows with the same key
    follow each other by their digests.
    """
    ship_package(leaves.sparkSession)
    others = [c for c in leaves.columns if c not in ("subroot", "root", "proof", leaf)]
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(leaf).alias("digest"),
        F.struct(*others).alias("row"),
        F.col(key).alias("key"),
    )
    placed = _placed(rows, ["key", "digest"]).drop("key")
    return _proved(placed, True, block_levels).select("row.*", F.col("digest").alias(leaf), "subroot", "root", "proof")


def document_manifest(spark: SparkSession, data_dir: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of the documents, and a trial of its proofs.

    In the trial a third of the texts have lost their capitals, so their proofs
    lead to another root.
    """
    docs = read_table(spark, data_dir, "documents")
    *fields, text = (F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text"))
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = F.when(altered, F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(text)
    leaves = docs.select("doc_id", "lang", digest_of(*fields, text).alias("leaf"), digest_of(*fields, lowered).alias("found"))
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return row_proofs(write_once(leaves, "manifest"), block_levels=block_levels).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.col("found"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
