"""Names are left alone, random keys are found, and known formats agree with Python's own patterns.

All keys and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import string
from hashlib import sha256

import pytest

from tailpipe.llm import secret_scan

NAMES = [
    "covid-19-pandemic-news",
    "windows10professional",
    "chapter_3_section_two",
    "covid19vaccination",
    "section1/paragraph2",
    "release-notes-version-2-final",
    "Quartalsbericht2024-Entwurf",
]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known(text: str | None) -> tuple[list[int], str]:
    """Counts by kind and the digest of the spans, by Python's patterns."""
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    listed = ",".join(f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in sorted(spans))
    return [sum(k == i for _, k, _ in spans) for i in range(3)], sha256(listed.encode()).hexdigest()


@pytest.mark.parametrize("alone", [True, False])
def test_names_stay(spark, data_root, alone):
    """Whether or not the table has other texts."""
    docs = spark.createDataFrame([(-i, f"see {name} for more") for i, name in enumerate(NAMES, start=1)], "doc_id long, text string")
    if not alone:
        docs = docs.union(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text"))
    found = secret_scan.find_secrets(docs).where("doc_id < 0 and size(secrets) > 0").collect()
    assert [NAMES[-r["doc_id"] - 1] for r in found] == []


def test_random_keys_are_found(spark):
    rng = random.Random(5)
    alphabets = [string.ascii_lowercase + string.digits, string.ascii_letters + string.digits]
    keys = ["".join(rng.choice(alphabets[i % 2]) for _ in range(20 + i % 30)) for i in range(400)]
    keys = [k for k in keys if re.search("[0-9]", k)]
    docs = spark.createDataFrame([(i, f"x {k} y") for i, k in enumerate(keys)], "doc_id long, text string")
    assert secret_scan.find_secrets(docs).where("size(secrets) = 1").count() > 0.97 * len(keys)


def test_known_formats(spark, tmp_path):
    rng = random.Random(6)
    parts = ["Password", "api_key", "apikey", "TOKEN", '"', "'", " ", "  ", ":", "=", "abc123", "a.b=c/d", "AKIA", "ABCD2345" * 2, "Z", "0123456789abcdef", "9f" * 5, "é", "\n", "🙂", "ſecret"]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(3000))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = secret_scan.document_secrets(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    for r in found.collect():
        assert ([r["n_assign"], r["n_access"], r["n_hex"]], r["base_sha256"]) == known(texts[r["doc_id"]]), texts[r["doc_id"]]
        assert sha256(",".join(s for s in r["spans"].split(",") if not s.startswith("random")).encode()).hexdigest() == r["base_sha256"]


def test_places_of_long_strings(spark):
    """As Python's patterns find them, also in texts of many words and next to characters outside the first plane."""
    rng = random.Random(7)
    parts = ["a" * 15, "b1" * 8, "C-/+_" * 5, "x", " ", "\n", "é", "🙂", "=", "ab cd", "z" * 16]
    texts = ["", "a " * 300_000 + "k" * 300_000 + " b", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 20))) for _ in range(1000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in docs.select("doc_id", secret_scan._random_spans(docs["text"]).alias("spans")).collect():
        want = [(m.start(), m.end()) for m in re.finditer("[A-Za-z0-9+/_-]{16,}", texts[r["doc_id"]])]
        assert [(x["start"], x["end"]) for x in r["spans"]] == want
