"""The streamed emissions report against plain loops over the messages at rest."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tailpipe.plans.messages import POSITION, decode_message_records, find_resent
from tailpipe.schema import LABEL
from tailpipe.sources import tables
from tailpipe.sources.streams import stream_folder
from tailpipe.streaming import emissions
from tests.test_streaming import drop_file, land_in_parts


def plain_report(feed) -> dict[tuple[str | None, dt.date], list[float]]:
    """Emissions by key and day."""
    again = {tuple(r[c] for c in POSITION) for r in find_resent(feed).collect()}
    place = {tuple(r[c] for c in POSITION): (r.key and bytes(r.key).decode(), r.day) for r in feed.selectExpr("*", "to_date(timestamp) day").collect()}
    out: dict = {}
    for r in decode_message_records(feed).collect():
        at = tuple(r[c] for c in POSITION)
        if at not in again and r[LABEL] is not None and np.isfinite(r[LABEL]):
            out.setdefault(place[at], []).append(r[LABEL])
    return out


def check(report, want) -> None:
    rows = report.collect()
    assert len(rows) == len(want)
    for r in rows:
        labels = want[r.key, r.day]
        assert (r.records, r.max_co2) == (len(labels), max(labels))
        assert np.isclose(r.mean_co2, np.mean(labels), rtol=1e-9)


def test_whole_feed(spark, data_root):
    feed = tables.feed_messages(spark, f"{data_root}/sf0.1")
    assert find_resent(feed).count()
    check(emissions.stream_fleet_emissions(spark, f"{data_root}/sf0.1"), plain_report(feed))


@pytest.mark.parametrize("copies", [1, 2])
def test_stops_and_restarts(spark, sf001, tmp_path, copies):
    """Also if every message is sent again after the stream was stopped."""
    feed = tables.feed_messages(spark, sf001)
    folder, chunks = land_in_parts(spark, feed, 3)
    want = plain_report(feed)
    if copies == 2:
        # Made up: the same payloads once more, a day later and at new offsets.
        later = [r.asDict() | {"offset": r.offset + 10**6, "timestamp": r.timestamp + dt.timedelta(days=1)} for c in chunks for r in c]
        chunks.append([tuple(r[c] for c in feed.columns) for r in later])
    for i, chunk in enumerate(chunks):
        drop_file(spark, folder, chunk, feed.schema, i)
        report = emissions.report_emissions(stream_folder(spark, folder, feed.schema, 1), f"{tmp_path}/state")
    check(report, want)


def test_empty_feed(spark, sf001, tmp_path):
    feed = tables.feed_messages(spark, sf001)
    folder, _ = land_in_parts(spark, feed, 3)
    drop_file(spark, folder, [], feed.schema, 0)
    assert emissions.report_emissions(stream_folder(spark, folder, feed.schema), f"{tmp_path}/state").count() == 0
