"""Toxicity scores by weak supervision.

Many weak voters look at a bounded sample of rated texts: lexicons of words and
of word beginnings that toxic texts use far more than others, patterns of
writing, and the ratings themselves.  A generative model estimates from their
votes alone how far each voter can be trusted and how far voters repeat each
other, and gives every text a chance of being toxic.  A linear classifier
trained on these chances then scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailpipe.llm.token_counts import by_bytes
from tailpipe.llm.words import Words, between, mix, utf8, word_hashes
from tailpipe.session import ship_package, write_once
from tailpipe.sources.tables import read_table, spread

#: Bound on the rated texts that voters and classifier learn from.
RATED_TEXTS = 8000
#: Bound on the entries of all lexicons together; the most telling ones stay.
ENTRIES = 50_000
#: Entries occur in so many toxic texts at least, and in the logarithm so much more often there.
LEAST_TEXTS, TELLING, VERY_TELLING = 3, 3.0, 4.5
#: Beginnings of so many bytes are entries of their own, as insults take endings.
BEGINNINGS = (5, 6, 7, 8)
#: No voter is trusted to err less often than this.
LEAST_ERROR = 0.003
BATCH_BYTES = 1 << 20
TOXIC_FROM = 0.3

LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
CAPITALS = np.isin(np.arange(256), range(0x41, 0x5B))
MARKS = np.isin(np.arange(256), list(b"!?"))
PATTERNS = ("capitals", "marks", "repeats")


class Toxicity(NamedTuple):
    """Hashes of lexicon entries in order, their weights, the weights of the patterns, and the score without any."""

    entries: np.ndarray
    weights: np.ndarray
    patterns: np.ndarray
    base: float


def _lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with accented Latin capitals made small; A-Z are left to the hashes."""
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data = data.copy()
    data[capital] += 0x20
    return data


def signs_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What the voters look at: row, hash and kind of every word and word beginning, and the patterns of each row.

    Kind 0 is a whole word, the others follow ``BEGINNINGS``.
    """
    data, bounds = utf8(column)
    words = between(_lowered(data), bounds, ~LETTERS[data[bounds[0] : bounds[-1]]])
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    whole = word_hashes(words, fold_case=True)
    rows, hashes = [row], [whole]
    for size in BEGINNINGS:
        longer = words.end - words.start > size
        start = words.start[longer]
        rows.append(row[longer])
        hashes.append(mix(word_hashes(Words(words.data, start, start + size, words.first), fold_case=True) + np.uint64(size)))
    kinds = np.repeat(np.arange(len(rows)), [len(r) for r in rows])

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds - bounds[0]])

    own = data[bounds[0] : bounds[-1]]
    twice = np.zeros(len(own), bool)
    twice[1:] = MARKS[own[1:]] & MARKS[own[:-1]]
    again = np.bincount(row[1:][(whole[1:] == whole[:-1]) & (row[1:] == row[:-1])], minlength=len(column))
    patterns = np.column_stack([2 * per_row(CAPITALS[own]) > per_row(LETTERS[own]), per_row(twice) > 0, again > 2])
    return np.concatenate(rows), np.concatenate(hashes), kinds, patterns


def label_model(votes: np.ndarray, start: np.ndarray, sources: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance that each text is toxic, given the votes (texts by voters) of voters of unknown quality.

    Expectation maximisation from the chances ``start``.  A voter that says what
    others of its source say anyway, among toxic texts or among clean ones,
    counts for less: its evidence is divided by the sum of its correlations with
    them.  Returns the
    chances, how often each voter says yes to clean and to toxic texts, and the
    correlations.
    """
    chance, votes = start.astype(float), votes.astype(float)
    for _ in range(rounds):
        share = np.clip(chance.mean(), 1e-4, 1 - 1e-4)
        sides = np.stack([1 - chance, chance])
        says = np.clip((sides @ votes + 0.5) / (sides.sum(axis=1, keepdims=True) + 1), LEAST_ERROR, 1 - LEAST_ERROR)
        # What voters have in common beyond the class of the text.
        together = votes.T @ votes / len(votes) - says.T * sides.mean(axis=1) @ says
        width = np.sqrt(np.clip(np.diag(together), 1e-9, None))
        together = together / np.outer(width, width)
        np.fill_diagonal(together, 1)
        own = 1 / (np.clip(together, 0, 1) * (sources[:, None] == sources)).sum(axis=0)
        yes, no = np.log(says[1] / says[0]), np.log((1 - says[1]) / (1 - says[0]))
        evidence = np.log(share / (1 - share)) + votes @ (own * yes) + (1 - votes) @ (own * no)
        chance = 1 / (1 + np.exp(-np.clip(evidence, -50, 50)))
    return chance, says, together


def _classifier(rows: np.ndarray, places: np.ndarray, scale: np.ndarray, chance: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on chances; the ridge penalty is lighter on signs of a larger ``scale``."""
    count = len(chance)
    values = np.append(np.zeros(len(scale)), np.log((chance.sum() + 0.5) / (count - chance.sum() + 0.5)))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        score = np.bincount(rows, (scale * values[:-1])[places], count) + values[-1]
        slope = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - chance) / count
        slopes = np.append(scale * np.bincount(places, slope[rows], len(scale)) + 2e-3 * values[:-1], slope.sum())
        mean += 0.1 * (slopes - mean)
        square += 0.01 * (slopes**2 - square)
        values = values - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return scale * values[:-1], float(values[-1])


def _found(hashes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The place of each hash among the sorted entries, or -1."""
    if not len(entries):
        return np.full(len(hashes), -1)
    some = np.zeros(1 << 20, bool)
    some[(entries >> np.uint64(44)).astype(np.int64)] = True
    likely = np.flatnonzero(some[(hashes >> np.uint64(44)).astype(np.int64)])
    place = np.minimum(np.searchsorted(entries, hashes[likely]), len(entries) - 1)
    out = np.full(len(hashes), -1)
    out[likely] = np.where(entries[place] == hashes[likely], place, -1)
    return out


def _lexicon(rated: DataFrame, toxic: int, clean: int) -> list:
    """Words and beginnings that are telling, with their kind and how many toxic and other texts have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in by_bytes(whole["text"], BATCH_BYTES):
                batch = whole.slice(part.start, part.stop - part.start)
                row, hashes, kinds, _ = signs_of(batch["text"])
                order = np.lexsort((row, hashes))
                row, hashes, kinds = row[order], hashes[order], kinds[order]
                new = np.ones(len(row), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
                row, hashes, kinds = row[new], hashes[new], kinds[new]
                first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
                bad = batch["toxic"].to_numpy(zero_copy_only=False)[row].astype(np.int64)
                n_toxic = np.add.reduceat(bad, first) if len(first) else bad
                n = np.diff(np.append(first, len(hashes)))
                columns = [hashes[first].astype(np.int64), kinds[first].astype(np.int32), n_toxic, n - n_toxic]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["entry", "kind", "toxic", "clean"])

    counted = rated.mapInArrow(count, "entry long, kind int, toxic long, clean long")
    counted = counted.groupBy("entry").agg(F.first("kind").alias("kind"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    telling = counted.where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= TELLING))
    return telling.orderBy(ratio.desc(), F.desc("toxic"), "entry").limit(ENTRIES).collect()


def _hits(column: pa.Array, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of row and entry in a text column, in row order, and the patterns of each row."""
    row, hashes, _, patterns = signs_of(column)
    place = _found(hashes, entries)
    some = place >= 0
    pairs = np.unique(row[some] * (len(entries) + 1) + place[some])
    return pairs // (len(entries) + 1), pairs % (len(entries) + 1), patterns


def _votes(rows: np.ndarray, places: np.ndarray, rating: np.ndarray, kinds: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """One vote for each text, kind of entry and degree of telling.

    A text is left out of the counts that decide on its own entries.
    """
    own, toxic = rating[rows], rating.sum()
    ratio = np.log((n_toxic[places] - own + 0.5) / (toxic - own + 1)) - np.log((n_clean[places] - ~own + 0.5) / (len(rating) - toxic - ~own + 1))
    votes = np.zeros((len(rating), 2 * (len(BEGINNINGS) + 1)), bool)
    for i, least in enumerate((TELLING, VERY_TELLING)):
        telling = ratio >= least
        votes[rows[telling], 2 * kinds[places[telling]] + i] = True
    return votes


def learn_toxicity(rated: DataFrame) -> Toxicity:
    """Learn from rows with a ``text`` and a rating ``toxic`` (true or false).

    The number of rows should be bounded, as their votes go to the Spark driver.
    Without a toxic row, every text scores close to 0.
    """
    ship_package(rated.sparkSession)
    rated = rated.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("boolean")).where("toxic is not null")
    toxic, clean = rated.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxic:
        return Toxicity(np.zeros(0, np.uint64), np.zeros(0), np.zeros(len(PATTERNS)), -10.0)
    found = _lexicon(rated, toxic, clean)
    hashes = np.array([r["entry"] for r in found], np.int64).astype(np.uint64)
    order = np.argsort(hashes)
    entries = hashes[order]
    kinds, n_toxic, n_clean = (np.array([r[c] for r in found], np.int64)[order] for c in ("kind", "toxic", "clean"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in by_bytes(whole["text"], BATCH_BYTES):
                batch = whole.slice(part.start, part.stop - part.start)
                row, place, patterns = _hits(batch["text"], entries)
                places = np.split(place.astype(np.int32), np.searchsorted(row, np.arange(1, len(batch))))
                columns = [batch["toxic"], pa.array(places, pa.list_(pa.int32())), pa.array(list(patterns), pa.list_(pa.bool_()))]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "places", "patterns"])

    seen = rated.mapInArrow(look, "toxic boolean, places array<int>, patterns array<boolean>").collect()
    rating = np.array([r["toxic"] for r in seen], bool)
    patterns = np.array([r["patterns"] for r in seen], bool)
    rows = np.repeat(np.arange(len(seen)), [len(r["places"]) for r in seen])
    places = np.concatenate([np.zeros(0, np.int64), *(np.array(r["places"], np.int64) for r in seen)])

    votes = np.column_stack([_votes(rows, places, rating, kinds, n_toxic, n_clean), patterns, rating])
    # People rated the texts without regard to the lexicons.
    sources = np.append(np.zeros(votes.shape[1] - 1), 1)
    chance, _, _ = label_model(votes, np.clip(rating, 0.05, 0.95), sources)
    row, pattern = np.nonzero(patterns)
    scale = np.log((n_toxic + 0.5) / (toxic + 1)) - np.log((n_clean + 0.5) / (clean + 1))
    weights, base = _classifier(
        np.concatenate([rows, row]), np.concatenate([places, pattern + len(entries)]), np.append(scale, np.ones(len(PATTERNS))), chance
    )
    return Toxicity(entries, weights[: len(entries)], weights[len(entries) :], base)


def score_toxicity(docs: DataFrame, model: Toxicity, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that the text is toxic, and ``predicted`` (1 or 0), in place of the text.

    Null text counts as empty.  Other columns are kept, unless they have one of
    the new names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    new = ["score", "predicted"]
    kept = docs.drop(*new).withColumn(text, F.col(text).cast("string"))
    others = [f for f in kept.schema.fields if f.name != text]
    shared = spark.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Toxicity(*shared.value)
        for whole in batches:
            for part in by_bytes(whole[text], BATCH_BYTES):
                batch = whole.slice(part.start, part.stop - part.start)
                row, place, patterns = _hits(batch[text], own.entries)
                total = own.base + np.bincount(row, own.weights[place], len(batch)) + patterns @ own.patterns
                chance = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
                found = [pa.array(chance), pa.array((chance >= TOXIC_FROM).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch[f.name] for f in others] + found, [f.name for f in others] + new)

    schema = T.StructType(others + [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return spread(kept).mapInArrow(score, schema)


def rated_texts(docs: DataFrame, labels: DataFrame, most: int = RATED_TEXTS) -> DataFrame:
    """The texts and ratings of about ``most`` labelled documents, drawn by a hash.

    The labels are drawn before they meet the texts, so no text is shuffled.
    """
    rated = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    share = min(1.0, most / max(1, rated.count()))
    drawn = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * most)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def held_out() -> Column:
    """Whether a document is kept from learning, to measure the scores on it."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rated = rated_texts(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    model = learn_toxicity(write_once(rated, "rated_texts"))
    return score_toxicity(docs.withColumn("held_out", held_out()), model)
