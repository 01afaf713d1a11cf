"""The hash tree against a plain one, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from hashlib import sha256

import pytest

from tailpipe.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and every leaf's steps, by plain recursion over levels."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i : i + 8] for i in range(0, len(leaves), 8)]
    top, above = tree([h(*run) for run in runs])
    return top, [[("".join(run[:i]), "".join(run[i + 1 :])), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def record(row) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"]]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows: list[dict]) -> list[tuple]:
    by_lang: dict = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        by_lang.setdefault(row["lang"], []).append(row)
    if not rows:
        return []
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([record(r) for r in by_lang[x]]) for x in langs}
    root, tops = tree([trees[x][0] for x in langs])
    out = []
    for lang, above in zip(langs, tops, strict=True):
        for row, steps in zip(by_lang[lang], trees[lang][1], strict=True):
            steps, text = steps + above, row["text"]
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and text is not None:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            found = record(row | {"text": text})
            for before, after in steps:
                found = h(before, found, after)
            proof = h(*(a + b for a, b in steps))
            out.append((row["doc_id"], record(row), trees[lang][0], root, proof, found, found == root))
    return out


def write(spark, folder, rows) -> str:
    schema = "doc_id long, text string, lang string, source string, n_chars long, root string"
    spark.createDataFrame([(*r.values(), "clash") for r in rows], schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def made_up(count: int) -> list[dict]:
    rng = random.Random(count)
    texts = [None, "", "Äpfel UND Birnen", "plain", "x" * 3000, "A\x00B"]
    langs = ["en"] * 9 + [None, "", "é", "zz"]
    return [
        {"doc_id": i * 3 - 40, "text": rng.choice(texts), "lang": rng.choice(langs), "source": rng.choice([None, "web"]), "n_chars": rng.choice([None, i])}
        for i in range(count)
    ]


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize("count", [0, 1, 9, 300])
def test_manifest(spark, tmp_path, count, levels):
    """With blocks of one level, the tree of 300 rows takes three rounds."""
    rows = made_up(count)
    found = manifest.document_manifest(spark, write(spark, tmp_path, rows), levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, manifest.document_manifest(spark, folder).collect())) == sorted(expected(rows))


def test_repeated_and_null_keys(spark):
    leaves = spark.createDataFrame([(None, "en", "a"), (1, "en", "b"), (1, "en", "b"), (None, None, "c")], "doc_id long, lang string, leaf string")
    proved = manifest.row_proofs(leaves)
    checked = proved.select("*", manifest.folded(proved["leaf"], proved["proof"]).alias("found")).collect()
    assert len(checked) == 4
    assert {r["found"] for r in checked} == {h("c", h("a", "b", "b"))}
