"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes from both ends and gives every position a
probability for each language; a document's probabilities are the mean over
all its positions.  States begin anew with each word, so a word that occurs
again needs no second reading.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.token_counts import by_bytes
from tailpipe.llm.words import WordMemo, words_of
from tailpipe.session import ship_package
from tailpipe.sources.tables import read_table, spread

UNKNOWN = "und"
STATE = 16
#: Longer words are read in parts of this many bytes.
LONGEST = 24
#: Bound on the labelled documents of each language that the network learns from.
DOCUMENTS_PER_LANGUAGE = 500
STEPS, BATCH, RATE = 600, 512, 0.01
WORDS_AT_A_TIME = 8192
BATCH_BYTES = 8 << 20
MEMO_WORDS = 1_000_000
#: With more languages than this, fewer words are held at a time, as each has a value for every language.
FEW_LANGUAGES = 16


class Network(NamedTuple):
    """Weights; of each direction, ``x`` maps bytes and ``u`` states to update gate, reset gate and candidate."""

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]


class Batch(NamedTuple):
    """Words by falling length, a row per position: bytes read forwards and backwards."""

    forwards: np.ndarray
    backwards: np.ndarray
    lengths: np.ndarray

    @property
    def active(self) -> np.ndarray:
        """The number of words that have each position."""
        return np.searchsorted(-self.lengths, -np.arange(len(self.forwards)), "left")

    def mirrored(self, values: np.ndarray) -> np.ndarray:
        """Values by distance from the word's end, as values by position, or the reverse."""
        at = self.lengths - 1 - np.arange(len(values))[:, None]
        return np.where((at >= 0)[..., None], values[np.maximum(at, 0), np.arange(len(self.lengths))], 0)


def _held(most: int, languages: int) -> int:
    """How much of ``most`` is held at a time with so many languages."""
    return max(1, most * FEW_LANGUAGES // max(FEW_LANGUAGES, languages))


def _parts(word: bytes) -> list[bytes]:
    return [word[a : a + LONGEST] for a in range(0, len(word), LONGEST)]


def _batch(words: list[bytes]) -> Batch:
    lengths = np.array([len(w) for w in words])
    top = int(lengths[0])
    forwards = np.frombuffer(b"".join(w.ljust(top, b"\0") for w in words), np.uint8).reshape(-1, top).T
    backwards = np.frombuffer(b"".join(w[::-1].ljust(top, b"\0") for w in words), np.uint8).reshape(-1, top).T
    return Batch(forwards, backwards, lengths)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(codes: np.ndarray, active: np.ndarray, x: np.ndarray, u: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The state after each position.  ``trace`` collects what backpropagation needs."""
    states = np.zeros((len(codes), codes.shape[1], len(u)), np.float32)
    last = np.zeros((codes.shape[1], len(u)), np.float32)
    for t, n in enumerate(active):
        given, carried, h = x[codes[t, :n]], last[:n] @ u, last[:n]
        gates = _sigmoid(given[:, : 2 * STATE] + carried[:, : 2 * STATE])
        update, reset = gates[:, :STATE], gates[:, STATE:]
        candidate = np.tanh(given[:, 2 * STATE :] + reset * carried[:, 2 * STATE :])
        states[t, :n] = candidate + update * (h - candidate)
        if trace is not None:
            trace.append((h, update, reset, candidate, carried[:, 2 * STATE :]))
        last = states[t]
    return states


def _back(codes: np.ndarray, active: np.ndarray, u: np.ndarray, trace: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time: gradients of ``x`` and ``u`` from those of the states."""
    dx, du = np.zeros((256, 3 * STATE), np.float32), np.zeros_like(u)
    later = np.zeros(slopes.shape[1:], np.float32)
    for t in range(len(codes) - 1, -1, -1):
        n = active[t]
        h, update, reset, candidate, carried = trace[t]
        d = slopes[t, :n] + later[:n]
        d_candidate = d * (1 - update) * (1 - candidate**2)
        d_update = d * (h - candidate) * update * (1 - update)
        d_reset = d_candidate * carried * reset * (1 - reset)
        np.add.at(dx, codes[t, :n], np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_carried = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        du += h.T @ d_carried
        later[:n] = d * update + d_carried @ u.T
    return dx, du


def _probabilities(batch: Batch, weights: dict[str, np.ndarray], traces: tuple[list, list] | None = None) -> tuple[np.ndarray, ...]:
    """Each language's probability at every position, and both directions' states there."""
    ahead, behind = traces or (None, None)
    left = _read(batch.forwards, batch.active, weights["x_forwards"], weights["u_forwards"], ahead)
    right = batch.mirrored(_read(batch.backwards, batch.active, weights["x_backwards"], weights["u_backwards"], behind))
    scores = np.exp(left @ weights["v_forwards"] + right @ weights["v_backwards"] + weights["bias"])
    return scores / scores.sum(axis=2, keepdims=True), left, right


def train_network(texts: list[tuple[str, str]], steps: int = STEPS, seed: int = 7) -> Network:
    """Learn from (text, language) pairs: every position of a word should name its text's language.

    Without any word to learn from, the network knows no language.
    """
    words = [(part, lang) for text, lang in texts for w in text.encode().split() for part in _parts(w)]
    languages = tuple(sorted({lang for _, lang in words}))
    rng = np.random.default_rng(seed)
    shapes = {f"{k}_{way}": shape for way in ("forwards", "backwards") for k, shape in (("x", (256, 3 * STATE)), ("u", (STATE, 3 * STATE)), ("v", (STATE, len(languages))))}
    weights = {k: rng.normal(0, 0.2, shape).astype(np.float32) for k, shape in shapes.items()}
    weights["bias"] = np.zeros(len(languages), np.float32)
    grouped: dict[str, list[bytes]] = {own: [] for own in languages}
    for w, lang in words:
        grouped[lang].append(w)
    by_language = list(grouped.values())
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    for step in range(1, steps * bool(languages) + 1):
        target = rng.integers(len(languages), size=BATCH)
        drawn = [by_language[k][int(rng.integers(len(by_language[k])))] for k in target]
        order = np.argsort([-len(w) for w in drawn], kind="stable")
        batch, target = _batch([drawn[i] for i in order]), target[order]
        traces: tuple[list, list] = ([], [])
        slope, left, right = _probabilities(batch, weights, traces)
        slope[:, np.arange(BATCH), target] -= 1
        slope *= (np.arange(len(slope))[:, None] < batch.lengths)[..., None] / np.float32(batch.lengths.sum())
        slopes = {"bias": slope.sum(axis=(0, 1))}
        for way, codes, states, trace in (("forwards", batch.forwards, left, traces[0]), ("backwards", batch.backwards, right, traces[1])):
            slopes[f"v_{way}"] = np.tensordot(states, slope, ((0, 1), (0, 1)))
            back = slope @ weights[f"v_{way}"].T
            back = back if way == "forwards" else batch.mirrored(back)
            slopes[f"x_{way}"], slopes[f"u_{way}"] = _back(codes, batch.active, weights[f"u_{way}"], trace, back)
        rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
        for k, slope_k in slopes.items():
            mean[k] += 0.1 * (slope_k - mean[k])
            square[k] += 0.01 * (slope_k**2 - square[k])
            weights[k] = weights[k] - np.float32(rate) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return Network(languages, {k: w.astype(np.float32) for k, w in weights.items()})


def word_evidence(network: Network, texts: list[str]) -> np.ndarray:
    """For each word, the sum of each language's probability over its positions."""
    parts = [(part, i) for i, t in enumerate(texts) for part in _parts(t.encode())]
    parts.sort(key=lambda part: -len(part[0]))
    out = np.zeros((len(texts), len(network.languages)), np.float32)
    size = _held(WORDS_AT_A_TIME, len(network.languages))
    for low in range(0, len(parts), size):
        some = parts[low : low + size]
        batch = _batch([w for w, _ in some])
        found = _probabilities(batch, network.weights)[0]
        found *= (np.arange(len(found))[:, None] < batch.lengths)[..., None]
        np.add.at(out, [i for _, i in some], found.sum(axis=0))
    return out


@lru_cache(maxsize=1)
def _memo(packed: bytes) -> WordMemo:
    network = Network(*pickle.loads(packed))
    size = len(network.languages)

    def compute(texts: list[str]) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pa.array(word_evidence(network, texts).ravel()), size)

    return WordMemo(compute, limit=_held(MEMO_WORDS, size))


def predict_language(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, in place of the text.

    Null text and text without a letter get the language ``und`` and score 0,
    and so does every text if the network knows no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = docs.drop("lang_pred", "score")
    others = [f for f in kept.schema.fields if f.name != text]
    shared = spark.sparkContext.broadcast(pickle.dumps(tuple(network)))
    names = np.array(network.languages)
    letter = re.compile(r"[^\W\d_]")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _memo(shared.value)
        for whole in batches:
            for rows in by_bytes(whole[text], _held(BATCH_BYTES, len(names))):
                batch = whole.slice(rows.start, rows.stop - rows.start)
                words = words_of(batch[text])
                evidence = memo.of(words).flatten().to_numpy().reshape(-1, len(names))
                sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(evidence, axis=0, dtype=np.float64)])
                pooled = np.diff(sums[words.first], axis=0)
                pooled /= np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)
                known = np.array([bool(letter.search(x or "")) for x in batch[text].to_pylist()], bool)
                best = np.where(known, names[pooled.argmax(axis=1)], UNKNOWN)
                score = np.where(known, np.clip(pooled.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch[f.name] for f in others] + [pa.array(best.tolist(), pa.string()), pa.array(score)],
                    [f.name for f in others] + ["lang_pred", "score"],
                )

    rows = kept.withColumn(text, F.col(text).cast("string"))
    if not network.languages:
        return rows.drop(text).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return spread(rows).mapInArrow(predict, schema + "lang_pred string, score double")


def labelled_sample(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> list[tuple[str, str]]:
    """About ``per_language`` texts of each language, drawn by a hash of the row."""
    named = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = named.groupBy("lang").count().collect()
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))])
    drawn = F.pmod(F.xxhash64("doc_id", "source"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    rows = named.where(drawn).select("text", "lang").limit(2 * per_language * len(counts)).collect()
    return [(r["text"], r["lang"]) for r in rows]


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, which the network never learns from."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(5)) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    network = train_network(labelled_sample(docs.where(~held_out())))
    return predict_language(docs.select("doc_id", held_out().alias("held_out"), "text"), network)
