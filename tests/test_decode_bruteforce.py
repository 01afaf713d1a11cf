"""Decoding of the real message and line tables against a plain-Python decoder of the same rule."""

from __future__ import annotations

import json
import math
import os

import pytest

from tailpipe.plans import messages
from tailpipe.schema import FLAG_FEATURES, RECORD_FIELDS
from tailpipe.sources import tables

NONFINITE = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf, "+INF": math.inf, "-INF": -math.inf}


def decode(text):
    """Records of one payload, or None when it does not decode."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=lambda c: NONFINITE[c])
    except (ValueError, KeyError):
        return None
    if isinstance(value, dict):
        value = [value]
    if not isinstance(value, list) or any(v is not None and not isinstance(v, dict) for v in value):
        return None
    out = []
    for pos, rec in enumerate(value):
        if rec is None:
            continue
        row = []
        for field in RECORD_FIELDS:
            v = rec.get(field)
            if field in FLAG_FEATURES:
                row.append(v if isinstance(v, bool) else None)
            elif isinstance(v, bool) or v is None:
                row.append(None)
            elif isinstance(v, (int, float)):
                row.append(float(v))
            elif isinstance(v, str) and v in NONFINITE:
                row.append(NONFINITE[v])
            else:
                row.append(None)
        out.append((pos, row))
    return out


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_messages_matches_plain_decoder(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    raw = tables.feed_messages(spark, data_dir).collect()
    want = set()
    for m in raw:
        recs = decode(m.value.decode("utf-8") if m.value is not None else None) or []
        for pos, row in recs:
            want.add((m.topic, m.partition, m.offset, pos, *map(norm, row)))
    got = {tuple(norm(v) for v in r) for r in messages.decode_messages(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_lines_matches_plain_decoder(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    want = []
    for line in tables.feed_lines(spark, data_dir).collect():
        for pos, row in decode(line.line) or []:
            want.append((line.file_name, line.line_no, pos, *map(norm, row)))
    got = [tuple(norm(v) for v in r) for r in messages.decode_feed_lines(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
