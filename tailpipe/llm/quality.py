"""Quality selection by ordinal regression on graded ratings.

A document's score is the sum of one weight for each distinct word and each
distinct kind of word ending it has, hashed to a fixed number of slots, and one
for saying a word twice in a row.
Ordered thresholds on the one score give the chance of every grade (a
cumulative-link model), from which follow the expected grade and the chance of
reaching a grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.token_counts import by_bytes
from tailpipe.llm.words import mix, word_hashes, words_of
from tailpipe.session import ship_package
from tailpipe.sources.tables import read_table, spread

SLOTS = 1 << 18
#: Bound on the rated documents that the model is fitted on.
RATED_DOCUMENTS = 8000
#: Slots that fewer rated documents use get no weight.
LEAST_DOCUMENTS = 5
ROUNDS, RATE, PENALTY = 200, 0.05, 2e-3
BATCH_BYTES = 1 << 18

TOXIC, POOR, GOOD = 0, 1, 2

#: Letters and digits by kind; other characters stand for themselves.
KINDS = np.arange(256, dtype=np.uint64)
KINDS[ord("A") : ord("Z") + 1] = ord("A")
KINDS[ord("a") : ord("z") + 1] = KINDS[128:] = ord("a")
KINDS[ord("0") : ord("9") + 1] = ord("0")


class Grader(NamedTuple):
    """Weights by slot, and the thresholds between one grade and the next."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """The chance of reaching grade 1, grade 2 and so on, by column."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def slots_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, slot) pairs of a text column, as two arrays in row order."""
    words = words_of(column)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    last = KINDS[words.data[words.end - 1]]
    before = np.where(words.end - words.start > 1, KINDS[words.data[np.maximum(words.end - 2, 0)]], np.uint64(0))
    ending = mix(before * np.uint64(256) + last + np.uint64(1))
    own = word_hashes(words, fold_case=True)
    again = np.flatnonzero((own[1:] == own[:-1]) & (row[1:] == row[:-1]))
    slot = np.concatenate([own, ending]) % np.uint64(SLOTS)
    pairs = np.unique(np.concatenate([np.concatenate([row, row]) * SLOTS + slot.astype(np.int64), row[again] * SLOTS]))
    return pairs // SLOTS, pairs % SLOTS


def telling(rows: np.ndarray, slots: np.ndarray, grades: np.ndarray, count: int) -> np.ndarray:
    """How strongly each slot tells grades apart: the largest log ratio between its shares above and below a threshold.

    At least 1, so that slots which tell little can still add up.
    """
    out = np.ones(SLOTS)
    for k in range(1, count):
        above = grades >= k
        shares = [(np.bincount(slots[side[rows]], minlength=SLOTS) + 1) / (side.sum() + 2) for side in (above, ~above)]
        out = np.maximum(out, np.abs(np.log(shares[0] / shares[1])))
    return out


def fit_grader(rows: np.ndarray, slots: np.ndarray, grades: np.ndarray, count: int) -> Grader:
    """Fit weights and thresholds to rated rows by maximum likelihood with a ridge penalty.

    ``count`` is the number of grades, from 0.  The penalty is lighter on slots
    that tell the grades apart, so that a rare insult gets a weight of its own.
    """
    weights = np.zeros(SLOTS)
    if not len(grades):
        return Grader(weights, np.zeros(count - 1))
    often = np.bincount(slots, minlength=SLOTS) >= LEAST_DOCUMENTS
    rows, slots = rows[often[slots]], slots[often[slots]]
    scale = telling(rows, slots, grades, count)
    reached = np.array([(grades >= k).mean() for k in range(1, count)]).clip(0.001, 0.999)
    first, steps = -np.log(reached[0] / (1 - reached[0])), np.log(np.diff(-np.log(reached / (1 - reached))).clip(0.01))
    values = [weights, np.array([first]), steps]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, ROUNDS + 1):
        thresholds = np.cumsum(np.concatenate([values[1], np.exp(values[2])]))
        score = np.bincount(rows, (scale * values[0])[slots], len(grades))
        below = 1 - Grader(weights, thresholds).chances(score)
        below = np.column_stack([np.zeros(len(score)), below, np.ones(len(score))])
        at = np.arange(len(score))
        high, low = below[at, grades + 1], below[at, grades]
        chance = np.maximum(high - low, 1e-12)
        slope = (1 - high - low) / len(score)
        edges = np.bincount(grades, -high * (1 - high) / chance, count)[:-1] + np.bincount(grades, low * (1 - low) / chance, count)[1:]
        edges = np.cumsum(edges[::-1])[::-1] / len(score)
        slopes = [scale * np.bincount(slots, slope[rows], SLOTS) + PENALTY * values[0], edges[:1], edges[1:] * np.exp(values[2])]
        for i, s in enumerate(slopes):
            means[i] += 0.1 * (s - means[i])
            squares[i] += 0.01 * (s**2 - squares[i])
            values[i] = values[i] - RATE * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    return Grader(scale * values[0], np.cumsum(np.concatenate([values[1], np.exp(values[2])])))


def train_grader(rated: DataFrame, grades: int, text: str = "text", most: int = RATED_DOCUMENTS) -> Grader:
    """Fit a grader to the column ``grade`` of the rated rows, or of twice ``most`` of them if there are more."""
    ship_package(rated.sparkSession)
    rated = rated.select(F.col("grade").cast("int"), F.col(text).cast("string").alias("text"))
    rated = rated.where(F.col("grade").isNotNull() & F.col("text").isNotNull())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, slot = slots_of(batch["text"])
            parts = np.split(slot.astype(np.int32), np.searchsorted(row, np.arange(1, len(batch))))
            slots = pa.array([p.tobytes() for p in parts[: len(batch)]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["grade"], slots], ["grade", "slots"])

    found = rated.mapInArrow(features, "grade int, slots binary").limit(2 * most).collect()
    slots = [np.frombuffer(r["slots"], np.int32) for r in found]
    rows = np.repeat(np.arange(len(found)), [len(s) for s in slots])
    return fit_grader(rows, np.concatenate([np.zeros(0, np.int32), *slots]), np.array([r["grade"] for r in found], int), grades)


def grade_documents(docs: DataFrame, grader: Grader, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``expected_grade``, ``p_top`` (the chance of the highest grade) and ``selected`` to every row.

    A row is selected unless the highest grade is less likely than not.  So a
    grader that had no rated rows to learn from, whose chances are all 0.5,
    selects every text.  Null text counts as empty and is not selected, as there
    is nothing to keep.  The text goes unless ``keep_text`` is set.
    """
    spark = docs.sparkSession
    ship_package(spark)
    new = ["expected_grade", "p_top", "selected"]
    kept = docs.drop(*new).withColumn(text, F.col(text).cast("string"))
    others = [f for f in kept.schema.fields if keep_text or f.name != text]
    shared = spark.sparkContext.broadcast(tuple(grader))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grader(*shared.value)
        for whole in batches:
            for rows in by_bytes(whole[text], BATCH_BYTES):
                batch = whole.slice(rows.start, rows.stop - rows.start)
                row, slot = slots_of(batch[text])
                chances = own.chances(np.bincount(row, own.weights[slot], len(batch)))
                filled = np.bincount(row, minlength=len(batch)) > 0
                found = [pa.array(chances.sum(axis=1)), pa.array(chances[:, -1]), pa.array((chances[:, -1] >= 0.5) & filled)]
                yield pa.RecordBatch.from_arrays([batch[f.name] for f in others] + found, [f.name for f in others] + new)

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return spread(kept).mapInArrow(grade, schema + "expected_grade double, p_top double, selected boolean")


def rated_documents(docs: DataFrame, labels: DataFrame, most: int = RATED_DOCUMENTS) -> DataFrame:
    """Texts with their grade (toxic, poor or good) of about ``most`` labelled documents, drawn by a hash.

    The labels are drawn before they meet the texts, so no text is shuffled.
    """
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    graded = labels.select("doc_id", grade.alias("grade")).where(F.col("doc_id").isNotNull() & F.col("grade").isNotNull())
    share = min(1.0, most / max(1, graded.count()))
    drawn = graded.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * most)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to train on."""
    docs = read_table(spark, data_dir, "documents")
    grader = train_grader(rated_documents(docs, read_table(spark, data_dir, "labels")), GOOD + 1)
    return grade_documents(docs.select("doc_id", "text"), grader)
