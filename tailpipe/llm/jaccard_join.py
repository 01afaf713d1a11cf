"""Near-duplicate documents by the Jaccard similarity of their word n-grams, without missing a pair.

Equal sets of n-grams are one set from the start.  Every n-gram is counted, and
every set orders its own from rare to common; two sets that are alike enough
share one of the few at the front, so only those fronts are joined.  Sizes, positions and parities by hash
class rule out most pairs before the sets themselves are compared.  The first
rounds compare each set with one centre only and merge what belongs together,
so a large group of copies costs as many comparisons as it has members; the
last round compares the pairs that are still apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.components import components
from tailpipe.llm.token_counts import by_bytes
from tailpipe.llm.words import buckets_of, mix, window_hashes, word_hashes, words_of
from tailpipe.session import passing_tables, ship_package, write_once
from tailpipe.sources.tables import read_table, spread

WORDS, PERCENT = 3, 90
#: Text per block, and hashes per bucket, when n-grams are counted; one task holds one of either at a time.
BLOCK_BYTES, BUCKET_HASHES = 4 << 20, 1 << 19
#: A set's sketch has one bit for each class of hashes: whether it has an odd number of them.
SKETCH_LONGS = 4
#: Rounds in which a set is compared with one other set only.
STAR_ROUNDS = 2
#: N-grams by which a pair that has met before is known, so that it is made once and not for each common n-gram.
FIRST_GRAMS = 16
BATCH_BYTES = 1 << 18
#: Documents whose texts are fetched by a broadcast of their ids; beyond that, by a shuffle.
BROADCAST_ROWS = 1_000_000
LONGS = pa.list_(pa.int64())


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct hashes of each row's n-grams in order, A-Z read as a-z.

    A text with fewer words is one n-gram; one without words has none.
    """
    words = words_of(column)
    hashes = word_hashes(words, fold_case=True)
    windows = window_hashes(hashes, n)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= n:
            yield np.unique(windows[low : high - n + 1])
        else:
            yield window_hashes(hashes[low:high], high - low) if high > low else hashes[:0]


def _least_overlap(total: Column, percent: int) -> Column:
    """The fewest common n-grams with which sets of ``total`` n-grams together are linked."""
    return F.ceil(total * percent / F.lit(100 + percent) - 1e-9)


def _set_id(own: np.ndarray) -> int:
    """A signed 64-bit name for a set of n-grams."""
    return int(mix(mix(own).sum(keepdims=True) + np.uint64(len(own))).astype(np.int64)[0])


def _each_set(batch: pa.RecordBatch | pa.Table, n: int) -> Iterator[np.ndarray]:
    for part in by_bytes(batch["text"], BATCH_BYTES):
        yield from ngram_sets(batch["text"].slice(part.start, part.stop - part.start), n)


def _fronts(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Each row's set: its size, name, sketch, and the rare n-grams that it must share with any set like it.

    Rows are dealt into blocks.  A block sends each of its n-grams once to the
    bucket that counts it, and gets back one byte for each: in how many blocks
    it occurs, in steps that grow with the number.  An n-gram that occurs once
    in the whole table comes before all others.  No other set can share it, so
    ``front`` leaves those out and ``alone`` tells how many they are.
    """
    kind = rows.schema["key"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = rows.sparkSession.sparkContext.defaultParallelism
    blocks, buckets = max(least, size // BLOCK_BYTES), max(least, size // 6 // BUCKET_HASHES)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).cast("int"))
    # The lowest bit tells whether the n-gram occurs more than once in the block.
    one = np.uint64(1)

    def send(table: pa.Table) -> pa.Table:
        found = np.concatenate([np.zeros(0, np.uint64), *_each_set(table, n)]) & ~one
        distinct, count = np.unique(found, return_counts=True)
        full, parts = buckets_of(distinct | (count > 1), buckets)
        columns = [pa.array([table["block"][0].as_py()] * len(full), pa.int32()), pa.array(full, pa.int32())]
        return pa.table([*columns, pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "bucket", "grams"])

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        flagged = np.concatenate(parts)
        _, where, seen = np.unique(flagged & ~one, return_inverse=True, return_counts=True)
        more = np.bincount(where, (flagged & one).astype(float))
        steps = np.minimum(8 * np.log2(seen + more), 255).astype(np.uint8)[where]
        answers = np.split(steps, np.cumsum([len(x) for x in parts])[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"], "steps": pa.array([x.tobytes() for x in answers], pa.binary())})

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        own_sets = list(_each_set(table, n))
        distinct = np.unique(np.concatenate([np.zeros(0, np.uint64), *own_sets]) & ~one)
        # A block without n-grams has no answers, and then no columns either.
        steps = b"".join(answers.sort_by("bucket")["steps"].to_pylist()) if len(answers) else b""
        common = np.frombuffer(steps, np.uint8)
        sizes, names, sketches, alone, fronts = [], [], [], [], []
        for own in own_sets:
            often = common[np.searchsorted(distinct, own & ~one)]
            order = np.lexsort((own, often))
            front = len(own) - -(-len(own) * percent // 100) + 1 if len(own) else 0
            sizes.append(len(own))
            names.append(_set_id(own))
            counts = np.bincount((own % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS)
            sketches.append(np.packbits(counts & 1).view(np.int64))
            alone.append(min(front, int((often == 0).sum())))
            fronts.append(own[order[alone[-1] : front]].astype(np.int64))
        return pa.table(
            {
                "key": table["key"],
                "size": pa.array(sizes, pa.int64()),
                "set": pa.array(names, pa.int64()),
                "sketch": pa.array(sketches, LONGS),
                "alone": pa.array(alone, pa.int32()),
                "front": pa.array(fronts, LONGS),
            }
        )

    sent = rows.groupBy("block").applyInArrow(send, "block int, bucket int, grams binary")
    answers = sent.groupBy("bucket").applyInArrow(count, "block int, bucket int, steps binary")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        describe, f"key {kind}, size long, set long, sketch array<long>, alone int, front array<long>"
    )


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether sizes and sketches of two sides leave room for a link.

    Each class with unlike parities holds an n-gram that only one set has.
    """
    size_x, size_y = F.col(f"{x}.size"), F.col(f"{y}.size")
    total = size_x + size_y
    parts = [(F.col(f"{x}.sketch")[i], F.col(f"{y}.sketch")[i]) for i in range(SKETCH_LONGS)]
    unlike = sum((F.bit_count(p.bitwiseXOR(q)) for p, q in parts), F.lit(0))
    fits = 100 * F.least(size_x, size_y) >= percent * F.greatest(size_x, size_y)
    return fits & (unlike <= total - 2 * _least_overlap(total, percent))


def _with_earlier(placed: DataFrame) -> DataFrame:
    """Add ``earlier``: those of a set's first shared n-grams that come before the row's own."""
    first = F.slice(F.array_sort(F.collect_list(F.struct("place", "gram"))), 1, FIRST_GRAMS)
    known = placed.groupBy("set").agg(first.alias("first"))
    earlier = F.transform(F.filter("first", lambda g: g["place"] < F.col("place")), lambda g: g["gram"])
    return placed.join(known, "set").withColumn("earlier", earlier).drop("first")


def _first_met(x: str, y: str, percent: int) -> Column:
    """Whether two sides with the same n-gram may be linked and have no earlier one in common.

    All sets order their n-grams alike, so a pair has one first common n-gram,
    and what follows it in the shorter rest bounds how many there are.
    """
    rest = F.least(*(F.col(f"{side}.size") - F.col(f"{side}.place") for side in (x, y)))
    enough = rest >= _least_overlap(F.col(f"{x}.size") + F.col(f"{y}.size"), percent)
    return enough & _may_link(x, y, percent) & ~F.arrays_overlap(f"{x}.earlier", f"{y}.earlier")


def _linked(
    rows: DataFrame, sets: DataFrame, pairs: DataFrame, n: int, percent: int, write: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The pairs (a, b) of sets that are alike enough, by comparing the sets in full.

    ``write`` stores the tables that the comparison reads.
    """
    pairs = write(pairs.select("a", "b"))
    asked = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct().join(sets.select("set", "key"), "set")
    asked = write(asked.withColumnRenamed("key", "asked"))
    if asked.count() <= BROADCAST_ROWS:
        asked = F.broadcast(asked)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(_each_set(batch, n))
            # Another row may have the same key and another text.
            right = [i for i, (x, name) in enumerate(zip(own, batch["set"].to_pylist(), strict=True)) if _set_id(x) == name]
            grams = pa.array([own[i].tobytes() for i in right], pa.binary())
            yield pa.RecordBatch.from_pydict({"set": batch["set"].take(pa.array(right, pa.int64())), "grams": grams})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch["grams_a"], batch["grams_b"], strict=True):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                alike.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_pydict({k: batch[k].filter(pa.array(alike, pa.bool_())) for k in ("a", "b")})

    texts = rows.join(asked, F.col("key").eqNullSafe(F.col("asked"))).select("set", "text")
    grams = write(texts.mapInArrow(read, "set long, grams binary"))
    for side in ("a", "b"):
        pairs = pairs.join(grams.select(F.col("set").alias(side), F.col("grams").alias(f"grams_{side}")), side)
    return pairs.mapInArrow(compare, "a long, b long").distinct()


def _still_apart(posted: DataFrame, sets: DataFrame, merged: DataFrame | None, turn: int) -> DataFrame:
    """Fronts' n-grams that sets of different components share.

    ``main`` is the first set that has the n-gram, in an order that differs with each turn.
    """
    named = sets.select("set", "size", "sketch", F.xxhash64("set", F.lit(turn)).alias("order"))
    if merged is None:
        named = named.withColumn("component", F.col("set"))
    else:
        named = named.join(merged, F.col("set") == F.col("node"), "left").drop("node")
        named = named.withColumn("component", F.coalesce("component", "set"))
    placed = posted.join(named, "set")
    mixed = placed.groupBy("gram").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("order", "set", "size", "sketch", "component")).alias("main")
    )
    return placed.join(mixed.where("low <> high").select("gram", "main"), "gram")


def _distinct_sets(rows: DataFrame, n: int, percent: int, job: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every row's description, the distinct sets, and the n-grams that fronts of several sets have."""
    described = write_once(_fronts(rows, n, percent), job)
    one = [F.first(c).alias(c) for c in ("size", "sketch", "alone", "front")]
    sets = write_once(described.where("size > 0").groupBy("set").agg(F.min("key").alias("key"), *one), job)

    posted = sets.select("set", "alone", F.posexplode("front").alias("place", "gram"))
    posted = posted.select("set", (F.col("alone") + F.col("place")).alias("place"), "gram")
    shared = posted.groupBy("gram").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low <> high")
    return described, sets, write_once(posted.join(shared.select("gram"), "gram"), job)


def count_links(docs: DataFrame, n: int = WORDS, percent: int = PERCENT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row its key and ``n_links``, the number of other rows that are linked with it.

    Links are those of :func:`near_duplicates`.  Here every pair of distinct
    sets that may be linked is compared, so the work grows with the square of a
    group's distinct sets; equal sets are compared once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    job = "count_links"
    rows = spread(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")))
    described, sets, posted = _distinct_sets(rows, n, percent, job)
    placed = posted.join(sets.select("set", "size", "sketch"), "set")
    placed = _with_earlier(placed)
    x, y = placed.alias("x"), placed.alias("y")
    met = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.set") < F.col("y.set")) & _first_met("x", "y", percent))
    met = met.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()
    with passing_tables(spark, job) as write:
        found = write_once(_linked(rows, sets, met, n, percent, write), job)

    copies = described.where("size > 0").groupBy("set").agg(F.count("*").alias("copies"))
    both = found.union(found.select("b", "a")).toDF("set", "other")
    others = both.join(copies.toDF("other", "n"), "other").groupBy("set").agg(F.sum("n").alias("others"))
    links = copies.join(others, "set", "left").select("set", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return described.join(links, "set", "left").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates(docs: DataFrame, n: int = WORDS, percent: int = PERCENT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Groups of rows whose sets of word n-grams are linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the key, ``n_shingles`` (the size of its
    set) and ``component_id``, the least key that it reaches through links.
    Null texts and texts without words have an empty set and are linked with
    nothing.  Rows with a null key join a group but never name it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    job = "near_duplicates"
    rows = spread(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")))
    described, sets, posted = _distinct_sets(rows, n, percent, job)

    links, merged = None, None
    for turn in range(STAR_ROUNDS):
        with passing_tables(spark, job) as write:
            x, y = _still_apart(posted, sets, merged, turn).where("component <> main.component").alias("x"), F.col("x.main")
            near = x.where(_may_link("x", "x.main", percent)).select(F.col("x.set").alias("a"), y["set"].alias("b"))
            near = near.groupBy("a").agg(F.min_by("b", F.xxhash64("b", F.lit(turn))).alias("b"))
            found = write_once(_linked(rows, sets, near, n, percent, write), job)
        links = found if links is None else links.union(found)
        merged = components(links, job)

    with passing_tables(spark, job) as write:
        placed = write(_with_earlier(write(_still_apart(posted, sets, merged, STAR_ROUNDS))))
        x, y = placed.where("component <> main.component").alias("x"), placed.alias("y")
        once = (F.col("y.component") == F.col("y.main.component")) | (F.col("x.set") < F.col("y.set"))
        apart = F.col("x.component") != F.col("y.component")
        met = x.join(y, (F.col("x.gram") == F.col("y.gram")) & apart & once & _first_met("x", "y", percent))
        met = met.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct()
        found = write_once(_linked(rows, sets, met, n, percent, write), job)
    merged = components(links.union(found), job)

    grouped = sets.select("set", "key").join(merged, F.col("set") == F.col("node"), "left")
    grouped = grouped.select("set", "key", F.coalesce("component", "set").alias("component"))
    named = grouped.join(grouped.groupBy("component").agg(F.min("key").alias("component_id")), "component")
    return described.join(named.select("set", "component_id"), "set", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
