"""Packing, decoding, quarantine and relay of messages."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tailpipe.plans import messages
from tailpipe.schema import RECORD_FIELDS
from tailpipe.sources import tables


def test_packed_messages_decode_back_to_source(spark, data_root):
    odd = f"{data_root}/odd"
    source = tables.vehicle_rows(spark, odd)
    frames = messages.write_frames(messages.pack_messages(source), tempfile.mkdtemp() + "/frames")
    sizes = frames.select("message_id", "n_records").orderBy("message_id").collect()
    assert all(r.n_records == 200 for r in sizes[:-1]) and 1 <= sizes[-1].n_records <= 200
    assert [r.message_id for r in sizes] == list(range(len(sizes)))
    decoded = messages.explode_records(
        frames, ["message_id"], F.from_json(F.col("value").cast("string"), "array<struct<" + ",".join(
            f"{c}:{'boolean' if c.startswith('Fuel_Type') else 'double'}" for c in RECORD_FIELDS) + ">>")
    )
    ranked = decoded.select((F.col("message_id") * 200 + F.col("pos")).alias("rank"), *RECORD_FIELDS)
    expected = source.select(
        (F.row_number().over(Window.orderBy("row_id")) - 1).alias("rank"), *RECORD_FIELDS
    )
    assert ranked.count() == source.count()
    assert ranked.exceptAll(expected).count() == 0 and expected.exceptAll(ranked).count() == 0


def test_malformed_reasons(spark):
    # Made-up broker frames with deliberately broken payloads.
    rows = [
        (0, None),
        (1, b""),
        (2, b"oops"),
        (3, b"[]"),
        (4, b"[null, null]"),
        (5, b'[{"Engine_Size": 1}, 5]'),
        (6, b'[{"Engine_Size": 1}]'),
        (7, b"{}"),
    ]
    df = spark.createDataFrame(
        [(b"k", v, "t", 0, o, None, 0) for o, v in rows],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    got = {r.offset: r.reason for r in messages.find_malformed(df).collect()}
    assert got == {0: "null_value", 1: "undecodable", 2: "undecodable", 3: "no_records", 4: "no_records", 5: "undecodable"}
    sizes = {r.offset: r.n_records for r in messages.sizes_of_messages(df).collect()}
    assert sizes == {0: None, 1: None, 2: None, 3: 0, 4: 2, 5: None, 6: 1, 7: 1}


def test_relay_skips_only_empty_lines(spark):
    # Made-up landed lines, including blank and malformed ones.
    lines = spark.createDataFrame(
        [("f", 1, "[]"), ("f", 2, ""), ("f", 3, "   "), ("f", 4, "oops"), ("f", 4, "oops")],
        "file_name string, line_no long, line string",
    )
    out = messages.relay_lines(lines).collect()
    assert sorted(r.line_no for r in out) == [1, 3, 4, 4]
    assert {r.key for r in out} == {"latest_data"} and {r.topic for r in out} == {"streaming_data"}


def test_landed_audit_blank_lines_are_spaces_and_tabs_only(spark):
    # Made-up landed lines: a carriage return alone is not blank, it is undecodable.
    lines = spark.createDataFrame(
        [("f", 1, "", None), ("f", 2, " \t ", None), ("f", 3, "\r", None), ("f", 4, "[]", None), ("f", 5, '[{"Engine_Size": 1}]', None)],
        "file_name string, line_no long, line string, landed_at timestamp",
    )
    r = messages.audit_landed_files(lines).first()
    assert (r.lines, r.empty_lines, r.undecodable_lines, r.records, r.landings) == (5, 2, 1, 1, 1)


def test_duplicates_treat_nan_and_signed_zero_as_equal(spark):
    from tailpipe.plans.vehicles import find_duplicates

    # Made-up vehicle rows: NaN twice, 0.0 and -0.0, and a null next to a NaN.
    nan = float("nan")
    base = ["VM-1", 2.0, 4.0, nan, 7.0, 6.0, 200.0, True, False, False, False, False]
    rows = [
        (1, *base),
        (2, *base),
        (3, "VM-2", 0.0, 4.0, 1.0, 1.0, 1.0, 1.0, True, False, False, False, False),
        (4, "VM-2", -0.0, 4.0, 1.0, 1.0, 1.0, 1.0, True, False, False, False, False),
        (5, "VM-1", 2.0, 4.0, None, 7.0, 6.0, 200.0, True, False, False, False, False),
    ]
    schema = "row_id long, model_key string, " + ", ".join(f"{c} double" for c in ["Engine_Size", "Cylinders", "Fuel_Consumption_City", "Fuel_Consumption_Hwy", "Fuel_Consumption_Comb", "CO2_Emissions"]) + ", " + ", ".join(f"Fuel_Type_{c} boolean" for c in "DENXZ")
    got = sorted((r.first_row_id, r.copies, list(r.row_ids)) for r in find_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, 2, [1, 2]), (3, 2, [3, 4])]
