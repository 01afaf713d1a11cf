"""Every corpus operator against a plain version on small rows, odd ones included.

The texts, secrets and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailpipe.llm import (
    decontamination,
    jaccard_join,
    language_id,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    token_counts,
    url_rules,
    vector_search,
)
from tailpipe.session import ship_package

ODD = [None, "", " \t\n", "one", "two words", "é ü\u00a0x ▁y  z\n\nend ", "long " * 3000, "a" * 5000, "x\x00y \x0b z", "🙂 🙂 <|endoftext|> </s>"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeé,.") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    plain = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(20, 90))) for _ in range(40)]
    near = [" ".join(w if rng.random() > 0.01 else "new" for w in plain[0].split(" ")).title() for _ in range(25)]
    shared = [f"{a} {plain[1]} {b}" for a, b in zip(plain[5:15], plain[15:25], strict=True)]
    return ODD + plain + near + shared + plain[:3] * 2


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names clash with those of the operators."""
    rows = [(i, t, "en", "s", i, "clash", -1) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, verdict string, size long"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_passages(docs, texts, nothing):
    own = [words(t) for t in texts]
    count = Counter(tuple(w[i : i + 8]) for w in own for i in range(len(w) - 7))
    for r in substring_dedup.repeated_passages(docs, window=8).collect():
        w = own[r.doc_id]
        gone = {j for i in range(len(w) - 7) if count[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept_text == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert {j for span in r.removed for j in range(span.first, span.last + 1)} == gone
    assert substring_dedup.repeated_passages(nothing).count() == 0


def test_token_counts(docs, texts, nothing):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for r in token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"), limit=100).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert r.over_limit == (r.n_tokens > 100)
        assert r.verdict == "clash"
    assert token_counts.count_tokens(nothing, tokenizer("piece_bpe_32k.model")).count() == 0


def test_packing(docs, texts, nothing):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    size, sequences, found = 64, {}, {}
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), size).collect()
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) and r.start == len(found.setdefault(r.doc_id, [])) == r.piece * size
        found[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: [*model.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= size
    # Best-fit of falling lengths needs at most 11/9 of the fewest sequences.
    assert len(sequences) <= 11 / 9 * sum(r.length for r in pieces) / size + 1
    assert packing.pack_documents(nothing, tokenizer("word_bpe_49k.json")).count() == 0


def test_words_are_encoded_a_few_at_a_time(monkeypatch):
    with open(tokenizer("word_bpe_49k.json"), "rb") as f:
        encode = packing._memo(f.read()).compute
    words = [f"word{i}" for i in range(7)]
    whole = encode(words)
    monkeypatch.setattr(packing, "ENCODED_WORDS", 3)
    assert encode(words).equals(whole) and len(whole) == 7 and len(encode([])) == 0


def components(sets: list[set], percent: int) -> list[int]:
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, texts, nothing, n, percent):
    lower = [words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    sets = [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set() for w in lower]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, n, percent).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, components(sets, percent), strict=True))}
    assert jaccard_join.near_duplicates(nothing, n, percent).count() == 0


def test_a_pair_meets_once(spark):
    """However many n-grams two sets share."""
    rows = [(i, 100, [0] * 4, place, place) for i in range(2) for place in range(10)]
    placed = jaccard_join._with_earlier(spark.createDataFrame(rows, "set long, size long, sketch array<long>, place int, gram long"))
    x, y = placed.alias("x"), placed.alias("y")
    met = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.set") < F.col("y.set")) & jaccard_join._first_met("x", "y", 90))
    assert [(r[0], r[1]) for r in met.select("x.set", "x.gram").collect()] == [(0, 0)]


def test_fronts_leave_out_what_no_other_row_has(spark):
    ship_package(spark)
    rows = spark.createDataFrame([(1, "a b c d e f g"), (2, "a b c d h i j"), (3, "k l m n"), (4, None)], "key long, text string")
    found = {r.key: (r.size, r.alone, r.front) for r in jaccard_join._fronts(rows, 3, 20).collect()}
    assert found[1] == found[2] and found[1][:2] == (5, 3) and len(found[1][2]) == 2
    assert found[3] == (2, 2, []) and found[4] == (0, 0, [])


def test_links_are_counted(docs, texts, nothing):
    lower = [words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in lower]
    want = {i: sum(i != j and bool(a) and 100 * len(a & b) >= 90 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    assert {r.doc_id: r.n_links for r in jaccard_join.count_links(docs, 3, 90).collect()} == want
    assert max(want.values()) > 2 and jaccard_join.count_links(nothing).count() == 0


def test_contained_items(spark, docs, texts, nothing):
    items = [(0, texts[len(ODD) + 1]), (1, " ".join(texts[len(ODD) + 2].split()[:18])), (2, None), (3, "too short"), (4, texts[len(ODD) + 1])]
    table = spark.createDataFrame(items, "item_id long, text string")

    def runs(text: str | None) -> set:
        own = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        return {tuple(own[i : i + 5]) for i in range(len(own) - 4)}

    want = {(d, i) for d, t in enumerate(texts) for i, x in items[:2] if len(runs(x) & runs(t)) >= 0.8 * len(runs(x))}
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()} == want and want
    assert decontamination.contained_items(nothing, table).count() == 0
    assert decontamination.contained_items(docs, table.limit(0)).count() == 0


def test_short_items_are_found(spark):
    texts = ["He said: to be, or not!", "not to be", "to or be", "他说，今天天气很好。然后走了", None, "", "be"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(0, "To be"), (1, "今天天气很好"), (2, "to be or not"), (3, "..."), (4, "he said to be or not")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.containment) for r in decontamination.contained_items(table, items).collect()}
    assert found == {(0, 0, 1.0), (1, 0, 1.0), (3, 1, 1.0), (0, 2, 1.0), (0, 4, 1.0)}


def test_secrets(spark, nothing):
    rng = random.Random(1)
    key = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(48))
    samples = [
        f"é {key} end",
        "Password = 'abc.def' and secret=token:abcdefgh",
        "AKIA" + "Z9" * 8 + " 0123456789abcdef01234567",
        "api_key: short thequickbrownfoxjumpsoverthelazydog",
        None,
        "",
    ]
    rows = spark.createDataFrame(list(enumerate(samples)), "doc_id long, text string")
    found = secret_scan.find_secrets(rows).withColumn("masked", secret_scan.masked(F.col("text"), F.col("secrets")))
    found = {r.doc_id: (r.masked, [secret_scan.KINDS[s.kind] for s in r.secrets]) for r in found.collect()}
    assert found[0] == ("é [secret] end", ["random"])
    assert found[1] == ("[secret]' and secret=token:abcdefgh", ["assign"])
    assert found[2] == ("[secret] [secret]", ["access", "hex"])
    assert found[3] == (samples[3], []) and found[4] == (None, []) and found[5] == ("", [])
    assert secret_scan.find_secrets(nothing).count() == 0


def test_short_random_keys_are_suspected(spark):
    # Keys made up for the test, without a label.
    keys = ["q7RzK2mXv9LpT4wB", "Zt5Yc8NdQ1hVk3JxW6sF"]
    rows = spark.createDataFrame([(i, f"see {key} there") for i, key in enumerate(keys)], "doc_id long, text string")
    found = secret_scan.find_secrets(rows).collect()
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in found} == {
        i: [(4, secret_scan.KINDS.index("random"), 4 + len(key))] for i, key in enumerate(keys)
    }


def test_url_rules(spark):
    urls = ["http://A.net/x?q#f", "https://b.example.NET/en/1", "http://example.net/en", "http://net", "http://xnet/", None, "no scheme", "http://a.org/fr/?x", "a://b://c.net/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    want = [
        ("a.net", "/x", "net/", "block"),
        ("b.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/en", "net/", "block"),
        ("net", "", None, "allow"),
        ("xnet", "/", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.org", "/fr/", "org/fr/", "allow"),
        ("b:", "//c.net/", None, "allow"),
    ]
    assert [found[i] for i in range(len(found))] == want * 2
    assert {r.rule for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {None}


def plain_verdict(host: str, path: str, rules) -> tuple[str | None, str]:
    fitting = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    return max(fitting)[2:] if fitting else (None, "allow")


def test_url_rules_of_many_shapes(spark):
    """Against trying every rule on every URL, one of them with thousands of labels and steps."""
    rng = random.Random(5)
    hosts = [".".join(rng.choice("abc") for _ in range(n)) for n in (1, 2, 2, 3, 4) for _ in range(8)] + ["a." * 3000 + "b", ""]
    paths = ["/" + "".join(f"{rng.choice('xy')}/" for _ in range(n)) for n in (0, 1, 1, 2, 3)] + ["/x" * 3000, "", "/x"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in sorted(set(hosts[:24])) for p in sorted(set(paths[:4])) if rng.random() < 0.4]
    pages = [(i, f"http://{h}{p}") for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    rows = found.collect()
    assert len(rows) == len(pages) and any(r.rule for r in rows)
    assert all((r.rule, r.verdict) == plain_verdict(r.host, r.path, rules) for r in rows)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
    assert [tuple(r) for r in found] == want
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_language(spark, nothing):
    rng = random.Random(4)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ção", "ei", "lh"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choice(sounds[lang]) for _ in range(3)) for _ in range(30))

    network = language_id.train_network([(text(k), k) for k in sounds for _ in range(30)], steps=80)
    rows = [(k, text(k)) for k in sounds for _ in range(20)] + [("und", None), ("und", ""), ("und", "12 !")]
    found = language_id.predict_language(spark.createDataFrame(rows, "lang string, text string"), network).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found) and all(r.lang_pred == "und" for r in found if r.lang == "und")
    assert language_id.predict_language(nothing, network).count() == 0
    empty = language_id.train_network([])
    assert {r.lang_pred for r in language_id.predict_language(nothing.union(nothing), empty).collect()} == set()


def test_every_language_is_learned(spark):
    rows = [(i, "s", f"l{i:03}", "text") for i in range(230)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    assert len({lang for _, lang in language_id.labelled_sample(table)}) == 230


def test_long_words_are_learned_whole():
    rng = random.Random(8)

    def text(sounds: str) -> str:
        return "".join(rng.choice(sounds) for _ in range(60))

    # Sentences without spaces that begin alike in both languages.
    network = language_id.train_network([("x" * 24 + text(own), own) for own in ("abc", "def") for _ in range(30)], steps=80)
    evidence = language_id.word_evidence(network, [text("abc"), text("def")])
    assert evidence.argmax(axis=1).tolist() == [0, 1]
    assert (evidence.max(axis=1) > 0.9 * evidence.sum(axis=1)).all()


def test_grades(spark, nothing):
    rng = random.Random(5)
    marks = {quality.TOXIC: "awful", quality.POOR: "BUY!!", quality.GOOD: "fine"}

    def text(grade: int) -> str:
        own = [rng.choice(["a", "the", "of", "house", "river", "stone"]) for _ in range(rng.randint(5, 60))]
        return " ".join([*own, marks[grade]])

    rated = [(i, text(i % 3), i % 3) for i in range(300)]
    grader = quality.train_grader(spark.createDataFrame(rated, "doc_id long, text string, grade int"), 3)
    assert grader.thresholds[0] < grader.thresholds[1]
    fresh = [(i, text(i % 3)) for i in range(90)] + [(90, None), (91, "")]
    found = quality.grade_documents(spark.createDataFrame(fresh, "doc_id long, text string"), grader).collect()
    assert np.mean([r.selected == (r.doc_id < 90 and r.doc_id % 3 == quality.GOOD) for r in found]) > 0.97
    means = [np.mean([r.expected_grade for r in found if r.doc_id < 90 and r.doc_id % 3 == k]) for k in range(3)]
    assert means == sorted(means)
    assert quality.grade_documents(nothing, quality.train_grader(nothing.withColumn("grade", F.lit(1)), 3)).count() == 0


def test_rare_insults_count(spark):
    rng = random.Random(6)
    insults = [f"made{i}up" for i in range(30)]

    def text(i: int) -> str:
        own = [rng.choice(["a", "the", "of", "house", "river", "stone"]) for _ in range(rng.randint(5, 60))]
        return " ".join([*own, insults[i // 4 % 30]] if i % 4 == 0 else own)

    # Every insult is in ten of the rated texts.
    rated = [(i, text(i), quality.GOOD if i % 4 else quality.TOXIC) for i in range(1200)]
    grader = quality.train_grader(spark.createDataFrame(rated, "doc_id long, text string, grade int"), 3)
    fresh = spark.createDataFrame([(i, text(i)) for i in range(120)], "doc_id long, text string")
    assert all(r.selected == (r.doc_id % 4 > 0) for r in quality.grade_documents(fresh, grader).collect())


def test_without_ratings_every_text_is_selected(docs, texts, nothing):
    grader = quality.train_grader(nothing.withColumn("grade", F.lit(1)), 3)
    found = {r.doc_id: r.selected for r in quality.grade_documents(docs, grader).collect()}
    assert found == {i: bool(words(t)) for i, t in enumerate(texts)}


def test_jobs_return_every_document(spark, sf001):
    n = spark.read.parquet(f"{sf001}/documents.parquet").count()
    kept = substring_dedup.corpus_without_repeats(spark, sf001)
    assert kept.count() == n
    untouched = kept.where("n_removed = 0").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").first()
    assert untouched.kept_sha256 == hashlib.sha256(" ".join(words(untouched.text)).encode()).hexdigest()


def test_pipeline(spark, sf001):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, sf001)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(F.col("n") > packing.SEQUENCE_TOKENS).count() == 0
