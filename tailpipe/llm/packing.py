"""Packing of tokenised documents into training sequences of a fixed length.

Best-fit: the longest pieces go first, each into the open sequence with the
smallest gap that holds it.  Pieces of one length are alike, and so are gaps of
one size, so both are kept in size order as runs: a run is a length with its
count, or a gap size with intervals of sequence numbers.  There are at most as
many runs as a sequence has tokens, however many documents there are.  In each
round the next run of pieces meets its successor among the gap runs, ranks
decide which pieces get which sequences, and what is left of the gaps returns
to the runs.  Spark tokenises, counts, ranks and places the pieces.
"""

from __future__ import annotations

import os
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.llm.token_counts import by_bytes
from tailpipe.llm.words import SPACES, WordMemo, Words, between, utf8
from tailpipe.session import ship_package, write_once
from tailpipe.sources.files import read_local
from tailpipe.sources.tables import read_table, spread

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
BATCH_BYTES = 4 << 20
#: Words encoded at a time; the tokenizer's own answers take a hundred times the memory of their ids.
ENCODED_WORDS = 4096

LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
MARKS = np.isin(np.arange(256), list(b".,;:!?*$%#)"))

PIECES = "piece int, start long, length long, ids binary"
PLAN = "length long, rank long, count long, sequence long, offset long"


def units_of(column: pa.Array) -> Words:
    """The parts of each text that the tokenizer treats apart.

    White space separates them, and a mark after an ASCII letter begins one.
    """
    data, bounds = utf8(column)
    own = data[bounds[0] : bounds[-1]]
    cut = MARKS[own]
    cut[1:] &= LETTERS[own[:-1]]
    return between(data, bounds, SPACES[own], cut)


@lru_cache(maxsize=1)
def _memo(model: bytes) -> WordMemo:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.Array:
        ids = [pa.array([], pa.list_(pa.uint32()))]
        for i in range(0, len(texts), ENCODED_WORDS):
            found = tokenizer.encode_batch_fast(texts[i : i + ENCODED_WORDS], add_special_tokens=False)
            ids.append(pa.array([x.ids for x in found], pa.list_(pa.uint32())))
        return pa.concat_arrays(ids)

    return WordMemo(encode)


def _pieces(ids: pa.Array, units: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Row, start, length and ids of each piece of the rows of a batch."""
    ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])[units.first].astype(np.int64)
    tokens = ids.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(ends) + 1
    count = -(-lengths // size)
    row = np.repeat(np.arange(len(lengths)), count)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * size
    length = np.minimum(size, lengths[row] - start)
    closed = np.insert(tokens, ends[1:], END_OF_DOCUMENT).astype("<u4")
    begin = ends[row] + row + start
    return row, start, length, [closed[a : a + n].tobytes() for a, n in zip(begin.tolist(), length.tolist(), strict=True)]


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, size: int, text: str, key: str) -> DataFrame:
    """Token ids of every row, closed by the end-of-document id and cut into pieces of at most ``size``.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_local(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, seen, part = _memo(model.value), Counter(), TaskContext.get().partitionId()
        for whole in batches:
            for rows in by_bytes(whole["text"], BATCH_BYTES):
                batch = whole.slice(rows.start, rows.stop - rows.start)
                units = units_of(batch["text"])
                row, start, length, ids = _pieces(memo.of(units), units, size)
                nth = []
                for n in length.tolist():
                    nth.append(seen[n])
                    seen[n] += 1
                columns = {
                    key: batch[key].take(pa.array(row)),
                    "piece": pa.array(start // size, pa.int32()),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids": pa.array(ids, pa.binary()),
                    "part": pa.array([part] * len(row), pa.int32()),
                    "nth": pa.array(nth, pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    rows = spread(docs.select(F.col(key), F.col(text).cast("string").alias("text")))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{key}` {kind}, {PIECES}, part int, nth long")


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for runs of pieces: (length, first rank, count, first sequence, offset).

    ``counts`` has the number of pieces of each length.
    """
    gaps: dict[int, deque[tuple[int, int]]] = {}
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                new = -(-left // (size // length))
                gaps[size] = deque([(opened, new)])
                opened, gap = opened + new, size
            first, many = gaps[gap].popleft()
            taken = min(many, left)
            if taken < many:
                gaps[gap].appendleft((first + taken, many - taken))
            if not gaps[gap]:
                del gaps[gap]
            if gap > length:
                gaps.setdefault(gap - length, deque()).append((first, taken))
            plan.append((length, rank, taken, first, size - gap))
            rank, left = rank + taken, left - taken
    return plan


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = SEQUENCE_TOKENS,
    text: str = "text",
    key: str = "doc_id",
    digest_only: bool = False,
) -> DataFrame:
    """Pack every row's token ids into as few sequences of ``size`` tokens as best-fit finds.

    Only texts longer than a sequence are cut.  Returns one row per piece: the
    key, ``piece``, ``start`` (tokens of its text before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.
    With ``digest_only``, ``ids_crc32`` takes the place of ``ids``.  Null text
    counts as empty, which is a piece of one end-of-document id; repeated rows
    are packed as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = tokenised_pieces(docs, tokenizer_path, size, text, key)
    if digest_only:
        pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    pieces = write_once(pieces, "packing")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # One row per length, so at most `size` rows.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit(counts, size), PLAN).withColumnRenamed("length", "of_length")
    ranked = pieces.join(parts, ["length", "part"]).withColumn("place", F.col("earlier") + F.col("nth"))
    fits = (F.col("length") == F.col("of_length")) & F.col("place").between(F.col("rank"), F.col("rank") + F.col("count") - 1)
    return ranked.join(F.broadcast(plan), fits).select(
        key,
        "piece",
        "start",
        "length",
        "ids_crc32" if digest_only else "ids",
        (F.col("sequence") + F.col("place") - F.col("rank")).alias("sequence_id"),
        "offset",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer, digest_only=True)
