"""The label model on votes with known qualities, and scores on texts that were not learned from.

The insults are made up for the tests.
"""

from __future__ import annotations

import os

import numpy as np
import pytest

from tailpipe.llm.toxicity import document_toxicity, label_model, learn_toxicity, score_toxicity

INSULTS = ["blorp", "Snarg", "vextig"]


def text(rng: np.random.Generator, toxic: bool, size: int = 40) -> str:
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 8))) for _ in range(size)]
    if toxic:
        words[rng.integers(0, size)] = str(rng.choice(INSULTS)) + str(rng.choice(["", "en!", "ous,"]))
    return " ".join(words)


def test_label_model():
    """Accuracies are found, and a voter that is there three times counts as one."""
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.2
    quality = [(0.9, 0.05), (0.7, 0.1), (0.8, 0.02), (0.6, 0.05)]
    votes = np.column_stack([np.where(truth, rng.random(len(truth)) < yes, rng.random(len(truth)) < no) for yes, no in quality])
    votes = np.column_stack([votes, votes[:, 1], votes[:, 1]])
    chance, says, together = label_model(votes, votes[:, 0] * 0.8 + 0.1, np.zeros(6))
    assert np.abs(says[1][:4] - [q[0] for q in quality]).max() < 0.05
    assert np.abs(says[0][:4] - [q[1] for q in quality]).max() < 0.05
    assert together[1, 4] > 0.95
    assert abs(together[0, 2]) < 0.1
    assert ((chance > 0.5) == truth).mean() > 0.96


@pytest.fixture(scope="module")
def rated(spark):
    rng = np.random.default_rng(2)
    rows = [(text(rng, toxic), toxic) for toxic in rng.random(600) < 0.3]
    return spark.createDataFrame([*((t, bool(x)) for t, x in rows), (None, False), ("unrated", None)], "text string, toxic boolean")


def test_scores(spark, rated):
    rng = np.random.default_rng(3)
    fresh = [(i, text(rng, i % 2 == 1, 40 if i else 50_000), "kept", 9.9) for i in range(300)]
    odd = [(-1, None, "kept", 0.0), (-2, "", None, 0.0), (-3, "?!", None, 0.0)]
    docs = spark.createDataFrame(fresh + odd + odd, "doc_id long, text string, other string, score double")
    found = score_toxicity(docs, learn_toxicity(rated))
    assert found.columns == ["doc_id", "other", "score", "predicted"]
    rows = found.collect()
    assert len(rows) == len(fresh) + 2 * len(odd)
    right = [r["predicted"] == r["doc_id"] % 2 for r in rows if r["doc_id"] >= 0]
    assert np.mean(right) > 0.97
    assert not any(r["predicted"] for r in rows if r["doc_id"] < 0)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert score_toxicity(docs.limit(0), learn_toxicity(rated)).collect() == []


def test_nothing_to_learn(spark, rated):
    docs = spark.createDataFrame([(1, "blorp")], "doc_id long, text string")
    for ratings in (rated.limit(0), rated.where("not toxic")):
        assert score_toxicity(docs, learn_toxicity(ratings)).first()["predicted"] == 0


def test_held_out_labels(spark, data_root):
    """Most toxic documents that were not learned from are found, and nearly all others left alone."""
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert found[found.toxic == 1].predicted.mean() > 0.85
    assert found[found.toxic == 0].predicted.mean() < 0.01
