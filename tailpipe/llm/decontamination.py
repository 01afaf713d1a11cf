"""Benchmark items inside training documents, by containment of their word shingles.

An item's sketch holds its shingles with the least hashes.  Items are parted by
size, and each part has a sketch just large enough that a document which
contains the required share of an item's shingles holds at least one of the
sketch, however long the document is.  So the search misses nothing, and an
exact count of the item's shingles in each document found decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.session import write_once
from tailpipe.sources.tables import read_table, spread

SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Rows and bytes (as JSON) of a table that is broadcast; beyond either it is shuffled.
BROADCAST_ROWS, BROADCAST_BYTES = 500_000, 64 << 20


def text_words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text.cast("string")), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, size: Column, name: Callable[[Column], Column]) -> Column:
    """A name for every run of ``size`` words; null if there are fewer words."""
    last = F.size(words) - (size - 1)
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: name(F.slice(words, i, size))))


def _spelled(words: Column, size: Column) -> Column:
    return F.array_distinct(_shingles(words, size, lambda run: F.array_join(run, " ")))


def _small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if its size allows it."""
    rows, size = table.agg(F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(table) if rows <= BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES else table


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    share: float = CONTAINED,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
) -> DataFrame:
    """Pairs of a document and an item of which it contains at least ``share`` of the distinct shingles.

    Returns the document's key, the item's key and ``containment``, one row per
    pair; items with equal words count as one, named by the least key, and so
    do rows with equal keys, by the one that contains most.  Null texts contain
    nothing.  An item with fewer words than a shingle is one shingle of its own
    length, so a document contains it wherever these words follow each other.
    """
    worded = items.select(F.col(item_key).alias("item"), text_words(F.col(item_text)).alias("words"))
    known = worded.where(F.size("words") > 0).groupBy("words").agg(F.min("item").alias("item"))
    known = known.withColumn("run", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    hashes = F.array_sort(F.array_distinct(_shingles(F.col("words"), F.col("run"), F.xxhash64)))
    hashed = known.select("item", hashes.alias("hashes"))
    # Parts by size, each up to twice the size of the one before.
    most = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    least = F.slice(F.col("hashes"), F.lit(1), (F.floor(most * (1 - share) + 1e-9) + 1).cast("int"))
    sketches = hashed.select("item", F.explode(least).alias("hash"))

    rows = spread(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    # A column of its own, else the text would be split again for each shingle.
    words = rows.select("key", text_words(F.col("text")).alias("words"))
    runs = sorted(r["run"] for r in known.select("run").distinct().collect())
    hashes = [F.coalesce(_shingles(F.col("words"), F.lit(n), F.xxhash64), F.array().cast("array<bigint>")) for n in runs or [SHINGLE_WORDS]]
    shingles = words.select("key", F.explode(F.concat(*hashes)).alias("hash"))
    found = shingles.join(_small(sketches), "hash").select(F.col("key").alias("found"), "item").distinct()
    found = write_once(found, "decontamination")

    pairs = rows.join(_small(found), F.col("key").eqNullSafe(F.col("found")))
    pairs = pairs.select("key", "item", text_words(F.col("text")).alias("words"))
    spelled = known.select("item", "run", _spelled(F.col("words"), F.col("run")).alias("wanted"))
    common = F.size(F.array_intersect("wanted", _spelled(F.col("words"), F.col("run"))))
    shares = pairs.join(_small(spelled), "item").select("key", "item", (common / F.size("wanted")).alias("containment"))
    best = shares.where(F.col("containment") >= share).groupBy("key", "item").agg(F.max("containment").alias("containment"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item_key), "containment")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it they contain."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
