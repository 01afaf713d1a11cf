"""Feed jobs without reference SQL against plain-Python versions over the real tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from tailpipe.plans import messages
from tailpipe.sources import tables
from tests.test_decode_bruteforce import decode


def payload(m):
    return None if m.value is None else m.value.decode("utf-8")


def elements(text):
    """All array elements, nulls included, or None when the text does not decode."""
    import json

    recs = decode(text)
    if recs is None:
        return None
    value = json.loads(text, parse_constant=lambda c: float("nan"))
    return 1 if isinstance(value, dict) else len(value)


def klass(row):
    x = row[:5] + row[6:]
    y = row[5]
    if any(v is None for v in x):
        return "null_feature"
    if not all(math.isfinite(v) for v in row[:5]):
        return "nonfinite_feature"
    if y is None:
        return "null_label"
    if not math.isfinite(y):
        return "nonfinite_label"
    return "trainable"


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def scale(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, tables.feed_messages(spark, data_dir).collect()


def test_sizes_and_malformed(spark, scale):
    data_dir, raw = scale
    sizes = {(r.topic, r.partition, r.offset): (r.key, r.n_records, r.value_bytes) for r in messages.message_sizes(spark, data_dir).collect()}
    bad = {(r.topic, r.partition, r.offset): (r.reason, r.value_text) for r in messages.malformed_messages(spark, data_dir).collect()}
    want_bad = {}
    for m in raw:
        k = (m.topic, m.partition, m.offset)
        text = payload(m)
        recs = decode(text)
        n = elements(text) if recs is not None else None
        assert sizes[k] == (None if m.key is None else m.key.decode("utf-8"), n, None if m.value is None else len(m.value))
        if text is None:
            want_bad[k] = ("null_value", None)
        elif recs is None:
            want_bad[k] = ("undecodable", text)
        elif not recs:
            want_bad[k] = ("no_records", text)
    assert bad == want_bad


def test_key_distribution(spark, scale):
    data_dir, raw = scale
    msgs, recs, parts = Counter(), Counter(), defaultdict(set)
    for m in raw:
        k = None if m.key is None else m.key.decode("utf-8")
        msgs[k] += 1
        recs[k] += len(decode(payload(m)) or [])
        parts[k].add(m.partition)
    got = {r.key: r for r in messages.key_distribution(spark, data_dir).collect()}
    assert set(got) == set(msgs)
    for k, n in msgs.items():
        assert (got[k].messages, got[k].records, got[k].partitions) == (n, recs[k], len(parts[k]))
        assert got[k].share == pytest.approx(n / len(raw))


def test_resent_messages(spark, scale):
    data_dir, raw = scale
    first = {}
    want = {}
    for m in sorted(raw, key=lambda m: (m.topic, m.partition, m.offset)):
        if m.value is None:
            continue
        key = (m.topic, m.partition, m.key, m.value)
        if key in first:
            recs = decode(payload(m))
            want[(m.topic, m.partition, m.offset)] = (first[key], None if recs is None else len(recs))
        else:
            first[key] = m.offset
    got = {(r.topic, r.partition, r.offset): (r.original_offset, r.n_records) for r in messages.resent_messages(spark, data_dir).collect()}
    assert got == want


def test_record_quality_and_examples(spark, scale):
    data_dir, raw = scale
    counts = Counter()
    examples = set()
    for m in raw:
        for pos, row in decode(payload(m)) or []:
            c = klass(row)
            counts[(m.topic, m.partition, c)] += 1
            if c == "trainable":
                feats = tuple(float(v) for v in row[:5] + row[6:])
                examples.add((m.topic, m.partition, m.offset, pos, feats, row[5]))
    got = {(r.topic, r.partition, r["class"]): r.records for r in messages.record_quality_report(spark, data_dir).collect()}
    assert got == dict(counts)
    ex = {(r.topic, r.partition, r.offset, r.pos, tuple(r.features), r.label) for r in messages.feed_training_examples(spark, data_dir).collect()}
    assert ex == examples


def test_landed_file_audit(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = tables.feed_lines(spark, data_dir).collect()
    per = defaultdict(list)
    for r in rows:
        per[r.file_name].append(r)
    got = {r.file_name: r for r in messages.landed_file_audit(spark, data_dir).collect()}
    assert set(got) == set(per)
    for f, rs in per.items():
        blank = [r for r in rs if re.fullmatch(r"[ \t]*", r.line)]
        undec = [r for r in rs if not re.fullmatch(r"[ \t]*", r.line) and decode(r.line) is None]
        records = sum(len(decode(r.line) or []) for r in rs)
        distinct = len({r.line_no for r in rs})
        g = got[f]
        assert (g.lines, g.distinct_lines, g.empty_lines, g.undecodable_lines, g.records) == (len(rs), distinct, len(blank), len(undec), records)
        assert g.landings == (len(rs) // distinct if len(rs) % distinct == 0 else None)
