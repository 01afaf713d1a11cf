"""Column expressions: formatting, decoding, features."""

from __future__ import annotations

import math
import random
import struct

from pyspark.sql import functions as F

from tailpipe.functions import features as fx
from tailpipe.functions.formatting import format_fixed
from tailpipe.functions.jsoncodec import decode_text, object_count, record_count
from tailpipe.schema import RECORD_SCHEMA


def test_format_fixed_matches_python(spark):
    random.seed(7)
    values = [0.125, 2.675, 1.005, -0.00001, -0.0, 0.0, 5e-05, 0.00015, 9.99995, 206.505, 1e13 + 0.5, -2.5, 1e14 + 0.015625, 2.0**53, 2.0**60, 2.0**63, -1e300]
    for _ in range(3000):
        values.append(random.choice([1, -1]) * 10 ** random.uniform(-6, 13))
        values.append(struct.unpack("d", struct.pack("Q", random.getrandbits(64)))[0])
    values = [v for v in values if math.isfinite(v)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", format_fixed("x", 2).alias("a"), format_fixed("x", 4).alias("b")).collect()
    for r in rows:
        assert r.a == f"{r.x:.2f}", r.x
        assert r.b == f"{r.x:.4f}", r.x


def test_format_fixed_special_values(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(format_fixed("x", 4)).collect()] == ["nan", "inf", "-inf", None]


# Payloads below are made up for the test, including deliberately broken JSON.
DECODE_CASES = [
    ('[{"Engine_Size":1,"Fuel_Type_D":true}]', 1, 1),
    ('{"Engine_Size":1,"Fuel_Type_D":true}', 1, 1),
    ("[]", 0, 0),
    ("", None, None),
    ("oops", None, None),
    (None, None, None),
    ('[{"Engine_Size":1},{"Engine_Size":2', None, None),
    ('[{"Engine_Size":1},5]', None, None),
    ("[null]", 1, 0),
    ("{}", 1, 1),
    ('[{"Engine_Size":1},null,{"Engine_Size":2}]', 3, 2),
]


def test_decode_rule(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _, _) in enumerate(DECODE_CASES)], "i int, v string")
    got = {r.i: (r.n, r.o) for r in df.select("i", record_count(decode_text("v")).alias("n"), object_count(decode_text("v")).alias("o")).collect()}
    for i, (_, n, o) in enumerate(DECODE_CASES):
        assert got[i] == (n, o), DECODE_CASES[i]


def test_decode_field_types(spark):
    # Made-up records: flags as 1/0, quoted numbers, quoted and bare non-finite values, a lower-cased name.
    text = '[{"Engine_Size":"1.5","Cylinders":NaN,"Fuel_Consumption_City":"Infinity","Fuel_Type_D":1,"fuel_type_e":true,"CO2_Emissions":"-Infinity"}]'
    df = spark.createDataFrame([(text,)], "v string")
    rec = df.select(F.explode(decode_text("v")).alias("r")).select("r.*").first()
    assert rec.Engine_Size is None
    assert math.isnan(rec.Cylinders)
    assert rec.Fuel_Consumption_City == float("inf")
    assert rec.CO2_Emissions == float("-inf")
    assert rec.Fuel_Type_D is None and rec.Fuel_Type_E is None
    assert list(rec.asDict()) == [f.name for f in RECORD_SCHEMA.fields]


def test_exclusion_classes_first_match(spark):
    nan, inf = float("nan"), float("inf")
    base = [4.0, 8.0, 12.0, 9.0, 10.0, 250.0, True, False, False, False, False]
    rows = [
        ("trainable", base),
        ("null_feature", [None] + base[1:]),
        ("null_feature", base[:5] + [None] + base[6:10] + [None]),
        ("nonfinite_feature", [nan] + base[1:5] + [None] + base[6:]),
        ("null_label", base[:5] + [None] + base[6:]),
        ("nonfinite_label", base[:5] + [inf] + base[6:]),
    ]
    schema = "want string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields)
    df = spark.createDataFrame([(w, *v) for w, v in rows], schema)
    for r in df.select("want", fx.exclusion_class().alias("got"), fx.exclusion_reasons().alias("all")).collect():
        assert r.got == r.want
    reasons = [r["all"] for r in df.select(fx.exclusion_reasons().alias("all")).collect()]
    assert reasons[3] == ["nonfinite_feature", "null_label"]


def test_format_fixed_on_decimal_ties(spark):
    # Shortest decimal forms that end in 5 just past the last kept place, where
    # the exact binary value decides the rounding direction.
    values = [i / 1000 for i in range(-20000, 20000) if i % 10 == 5]
    values += [i / 100000 for i in range(-20000, 20000) if i % 10 == 5]
    values += [i / 1000 + 1e9 for i in range(0, 2000) if i % 10 == 5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", format_fixed("x", 2).alias("a"), format_fixed("x", 4).alias("b")).collect():
        assert r.a == f"{r.x:.2f}", r.x
        assert r.b == f"{r.x:.4f}", r.x
