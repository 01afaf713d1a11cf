"""Removal of passages that a corpus repeats.

Every window of a fixed number of words gets a Rabin-Karp hash.  Documents are
dealt into blocks; a block sends each hash once to the bucket that owns the
hash's range, where all blocks' hashes are counted, and gets back one bit per
hash.  So a window costs eight bytes and one bit of shuffle, and a passage that
a million documents repeat arrives once per block.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.words import Words, buckets_of, window_hashes, word_hashes, words_of
from tailpipe.session import ship_package
from tailpipe.sources.tables import read_table

WINDOW_WORDS = 35
#: Text per block, and hashes per bucket; both are held by one task at a time.
BLOCK_BYTES = 8 << 20
BUCKET_HASHES = 2 << 20

RESULT = "n_words long, n_removed long, removed array<struct<first:long,last:long>>, kept_text string"
INTERVALS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that lie within one row, and the words they begin at.

    The hash's lowest bit is left free.
    """
    begins = np.arange(max(0, len(words.start) - length + 1))
    row = np.searchsorted(words.first, begins, "right")
    inside = begins + length <= words.first[np.minimum(row, len(words.first) - 1)]
    return window_hashes(word_hashes(words), length)[inside] & ~np.uint64(1), begins[inside]


def _repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and whether each occurs more than once."""
    distinct, count = np.unique(hashes, return_counts=True)
    return distinct, count > 1


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove every word covered by a window whose words also begin elsewhere.

    Returns one row per input row: the key, ``n_words``, ``n_removed``,
    ``removed`` (maximal intervals of word positions, both ends included) and
    ``kept_text`` (the other words, joined by one space).  All occurrences of
    a repeated passage go, the first one too.  Null or blank text has no words
    and an empty ``kept_text``; repeated rows and null keys are ordinary rows.
    Two different windows share a 63-bit hash with a chance of one in 10^18,
    in which case both count as repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = spark.sparkContext.defaultParallelism
    blocks = max(least, size // BLOCK_BYTES)
    buckets = max(least, size // 6 // BUCKET_HASHES)
    rows = rows.withColumn("block", F.pmod(F.xxhash64(key, "text"), F.lit(blocks)).cast("int"))

    def send(table: pa.Table) -> pa.Table:
        hashes, often = _repeated(_windows(words_of(table["text"]), window)[0])
        full, parts = buckets_of(hashes | often, buckets)
        return pa.table(
            {
                "block": pa.array([table["block"][0].as_py()] * len(full), pa.int32()),
                "bucket": pa.array(full, pa.int32()),
                "hashes": pa.array([part.tobytes() for part in parts], pa.binary()),
            }
        )

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        flagged = np.concatenate(parts)
        hashes = flagged & ~np.uint64(1)
        order = np.argsort(hashes)
        ordered = hashes[order]
        same = ordered[1:] == ordered[:-1]
        often = np.zeros(len(hashes), bool)
        often[order[1:][same]] = True
        often[order[:-1][same]] = True
        often |= (flagged & np.uint64(1)).astype(bool)
        bits = [np.packbits(x).tobytes() for x in np.split(often, np.cumsum([len(x) for x in parts])[:-1])]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "often": pa.array(bits, pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = words_of(table["text"])
        hashes, begins = _windows(words, window)
        distinct, where = np.unique(hashes, return_inverse=True)
        # A block without windows has no answers, and then no columns either.
        bits = {} if not len(answers) else dict(zip(answers["bucket"].to_pylist(), answers["often"].to_pylist(), strict=True))
        often = [np.unpackbits(np.frombuffer(bits[b], np.uint8), count=len(part)) for b, part in zip(*buckets_of(distinct, buckets), strict=True)]
        hit = begins[np.concatenate(often).astype(bool)[where]] if often else begins
        edge = np.zeros(len(words.start) + 1, np.int32)
        edge[hit] += 1
        edge[hit + window] -= 1
        gone = np.cumsum(edge[:-1]) > 0
        removed, kept = [], []
        for r in range(len(table)):
            low, high = words.first[r], words.first[r + 1]
            mask = gone[low:high]
            turns = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
            own = (table["text"][r].as_py() or "").encode().split()
            removed.append([{"first": a, "last": b - 1} for a, b in zip(turns[::2], turns[1::2], strict=True)])
            kept.append(b" ".join(compress(own, ~mask) if turns else own).decode())
        total = np.concatenate([[0], np.cumsum(gone)])[words.first]
        return pa.table(
            {
                key: table[key],
                "n_words": np.diff(words.first),
                "n_removed": np.diff(total),
                "removed": pa.array(removed, INTERVALS),
                "kept_text": pa.array(kept, pa.string()),
            }
        )

    sent = rows.groupBy("block").applyInArrow(send, "block int, bucket int, hashes binary")
    answers = sent.groupBy("bucket").applyInArrow(count, "block int, bucket int, often binary")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        remove, f"{key} {docs.schema[key].dataType.simpleString()}, {RESULT}"
    )


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without their repeated passages: word counts and a digest of what is kept."""
    kept = repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
