"""Secrets in texts: known formats, and strings that pass for random.

Known formats are found by patterns.  Of the other long strings of letters and
digits, those are suspected that a battery of tests cannot tell from random
ones: a chi-squared test for even use of the encoding's alphabet, a runs test
for the order of high and low characters, and a test for correlation between
neighbours.  Dismissing a string as ordinary is the discovery here, and the
Benjamini-Hochberg rule bounds the share of random strings among those
dismissed, apart for each class of length, because short strings give the tests
less to work with.  Names and titles with a number in them are too short to fail
these tests; they are told by how they alternate between vowels, consonants,
digits and marks, which in random strings follow each other by chance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.sources.tables import read_table

#: The first two letters are looked up before the words are compared.
ASSIGN = r"""(?i)(?=[apst][aeop])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Characters of strings that the tests judge, one by one: Java looks these up in a table, but tries ranges in turn.
CHARACTERS = rf"{digits}{ascii_letters}+/_\-"
#: Such a string (group 1) after all text since the one before.  Shorter ones are passed over whole, so no character is tried twice.
RANDOM = rf"\G(?:[{CHARACTERS}]{{0,15}}+[^{CHARACTERS}]++)*+([{CHARACTERS}]{{16,}}+)"

ALPHABETS = {
    "[0-9a-f]+": "0123456789abcdef",
    "[0-9A-F]+": "0123456789ABCDEF",
    "[0-9a-z]+": "0123456789abcdefghijklmnopqrstuvwxyz",
    "[0-9A-Z]+": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "[0-9A-Za-z]+": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "[0-9A-Za-z_-]+": "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
    ".*": "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
#: A random string is dismissed by mistake at most this often among all dismissed.
FALSE_DISMISSALS = 0.01
#: Characters by kind, and how often a kind follows another one in ordinary names.
SOUNDS = {"vowel": "aeiouy", "consonant": "bcdfghjklmnpqrstvwxz", "digit": "0123456789", "mark": "+-/_"}
FOLLOWS = {
    "vowel": {"vowel": 0.15, "consonant": 0.79, "digit": 0.02, "mark": 0.04},
    "consonant": {"vowel": 0.50, "consonant": 0.44, "digit": 0.02, "mark": 0.04},
    "digit": {"vowel": 0.10, "consonant": 0.15, "digit": 0.55, "mark": 0.20},
    "mark": {"vowel": 0.25, "consonant": 0.60, "digit": 0.13, "mark": 0.02},
}
#: A string so many times likelier as a name than as a random string is a name.
#: By Markov's inequality at most one random string in so many is taken for one.
LIKELIER = 10
#: Upper ends of the length classes but the last.
LENGTH_CLASSES = [23, 32, 48, 64, 128]
#: Chances are counted in steps of a twentieth of a power of ten, down to 1e-30.
STEPS_PER_POWER, SMALLEST_POWER = 20, 30
KINDS = ["assign", "access", "hex", "random"]

#: ``kind`` is a position in KINDS; spans sort by start, then kind.
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _placed(steps: Column, kind: str, least: int = 0) -> Column:
    """Spans in code points, the end excluded, from the lengths of matches (``size``) and of the texts before them (``gap``).

    Matches with ``own`` below ``least`` are dropped.
    """

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["size"]
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        return F.struct(
            end.alias("at"), F.when(step["own"] >= least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans")
        )

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda done: done["spans"])


def _spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Spans of a pattern's matches whose ``group`` has at least ``least`` characters."""
    found = [F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group)]
    steps = F.transform(
        F.arrays_zip(F.split(text, pattern).alias("gap"), found[0].alias("size"), found[1].alias("own")),
        lambda x: F.struct(*[F.length(x[name]).alias(name) for name in ("gap", "size", "own")]),
    )
    steps = F.filter(steps, lambda x: x["size"].isNotNull())
    return F.when(text.rlike(pattern), _placed(steps, kind, least)).otherwise(F.array().cast(SPANS))


def _random_spans(text: Column) -> Column:
    """Spans of the strings that the tests judge."""

    def step(whole: Column, own: Column) -> Column:
        size = F.length(own)
        return F.struct((F.length(whole) - size).alias("gap"), size.alias("size"), size.alias("own"))

    return _placed(F.zip_with(*[F.regexp_extract_all(text, F.lit(RANDOM), F.lit(g)) for g in (0, 1)], step), "random")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression of a value that is computed once, however often the expression names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _tail(z: Column) -> Column:
    """The chance that a standard normal variable exceeds z."""
    return _let(z, _upper_tail)


def _upper_tail(z: Column) -> Column:
    t = 1 / (1 + 0.2316419 * F.abs(z))
    terms = [1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530]
    upper = F.exp(-z * z / 2) / 2.5066282746 * reduce(lambda total, c: (total + c) * t, terms, F.lit(0.0))
    return F.when(z >= 0, upper).otherwise(1 - upper)


def randomness(value: Column) -> Column:
    """How likely a random string of the same encoding looks at least as ordinary as ``value``.

    The least chance of the three tests, times three.  The encoding is the
    first alphabet that holds all characters.
    """

    def coded(given: Column, alphabet: Column) -> Column:
        centre = (F.length(alphabet) + 1) / 2
        codes = F.transform(F.split(given, ""), lambda c: F.position(c, alphabet) - centre)
        return _let(codes, lambda x: _battery(given, F.length(alphabet).cast("double"), x))

    def encoded(given: Column) -> Column:
        fitting = [F.when(given.rlike(f"^{pattern}$"), F.lit(letters)) for pattern, letters in ALPHABETS.items()]
        return _let(F.coalesce(*fitting), lambda alphabet: coded(given, alphabet))

    return _let(value, encoded)


def _battery(value: Column, width: Column, codes: Column) -> Column:
    """The tests on a string whose characters have the given places in an alphabet, counted from its centre."""
    size = F.length(value).cast("double")
    sides = F.transform(codes, lambda x: F.when(x > 0, 1.0).otherwise(0.0))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def neighbours(values: Column, f) -> Column:
        return total(F.zip_with(F.slice(values, F.lit(1), F.length(value) - 1), F.slice(values, F.lit(2), F.length(value) - 1), f))

    squares = total(F.transform(F.array_distinct(F.split(value, "")), lambda c: F.pow(size - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0))))
    free = width - 1
    # The cube root of a chi-squared variable is close to normal.
    uneven = (F.cbrt((squares * width / size - size) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    runs = neighbours(sides, lambda a, b: F.abs(a - b)) + 1

    def order(expected: Column) -> Column:
        spread = F.sqrt((expected - 1) * (expected - 2) / (size - 1))
        return F.when(spread > 0, F.abs(runs - expected) / spread).otherwise(F.sqrt(size))

    ordered = _let(total(sides), lambda high: order(2 * high * (size - high) / size + 1))
    power = total(F.transform(codes, lambda x: x * x))
    serial = F.abs(neighbours(codes, lambda a, b: a * b)) / power * F.sqrt(size)
    return F.least(F.lit(1.0), 3 * F.least(_tail(uneven), 2 * _tail(ordered), 2 * _tail(serial)))


def _follows(letters: str) -> Column:
    """For each pair of kinds, the logarithm of how much likelier it is in a name than in a random string of these letters."""
    share = {kind: max(1, sum(c in own for c in letters.lower())) / len(letters) for kind, own in SOUNDS.items()}
    return F.array(*[F.lit(log(FOLLOWS[a][b] / share[b])) for a in SOUNDS for b in SOUNDS])


def reads_as_name(value: Column) -> Column:
    """Whether the order of vowels, consonants, digits and marks is that of a name rather than of a random string."""
    every = "".join(SOUNDS.values())
    kinds = "".join(str(i) * len(own) for i, own in enumerate(SOUNDS.values()))

    def likelier(kind: Column, table: Column) -> Column:
        count = F.size(kind) - 1
        pairs = F.zip_with(F.slice(kind, F.lit(1), count), F.slice(kind, F.lit(2), count), lambda a, b: F.get(table, a * len(SOUNDS) + b))
        return F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b) >= log(LIKELIER)

    def judged(given: Column) -> Column:
        fitting = [F.when(given.rlike(f"^{pattern}$"), _follows(letters)) for pattern, letters in ALPHABETS.items()]
        own = F.transform(F.split(F.translate(F.lower(given), every, kinds), ""), lambda c: c.cast("int"))
        return _let(F.coalesce(*fitting), lambda table: _let(own, lambda kind: likelier(kind, table)))

    return _let(value, judged)


def _level(value: Column) -> Column:
    """The chance as a whole number that grows as it falls."""
    chance = F.greatest(randomness(value), F.lit(10.0**-SMALLEST_POWER))
    return F.floor(-F.log10(chance) * STEPS_PER_POWER).cast("int")


def _length_class(size: Column) -> Column:
    return sum(((size > F.lit(most)).cast("int") for most in LENGTH_CLASSES), F.lit(0))


def _candidate(value: Column) -> Column:
    """Strings with letters and digits; a run of letters alone is a word."""
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def dismissal_levels(docs: DataFrame, text: str = "text", rate: float = FALSE_DISMISSALS) -> list[int]:
    """For each class of length, the least level at which strings are dismissed as ordinary.

    The Benjamini-Hochberg rule over all strings of the table, from counts by level.
    """
    value = F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(RANDOM), F.lit(1))).alias("value")
    strings = docs.select(value).where(_candidate(F.col("value")))
    levels = strings.groupBy(_length_class(F.length("value")).alias("class"), _level(F.col("value")).alias("level")).count()
    classes = Window.partitionBy("class")
    rank = F.sum("count").over(classes.orderBy(F.desc("level")))
    chance = F.pow(F.lit(10.0), -F.col("level") / STEPS_PER_POWER)
    passing = levels.select("class", "level", (chance <= rank * rate / F.sum("count").over(classes)).alias("passes"))
    found = {r["class"]: r["level"] for r in passing.where("passes").groupBy("class").agg(F.min("level").alias("level")).collect()}
    never = SMALLEST_POWER * STEPS_PER_POWER + 1
    return [found.get(c, never) for c in range(len(LENGTH_CLASSES) + 1)]


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: spans of known formats and of strings that pass for random.

    A span has its start and end in code points (the end excluded) and the
    position of its kind in KINDS; spans are in order of start and kind.  A
    random string that touches a span of a known format adds nothing and is
    left out.  Null text counts as empty and has no spans.
    """
    levels = F.array(*[F.lit(x) for x in dismissal_levels(docs, text)])
    own = F.coalesce(F.col(text).cast("string"), F.lit(""))
    none = F.array().cast(SPANS)
    # Access keys and hexadecimal strings are part of strings that the tests judge, so most texts need no search for them.
    keys = F.when(F.col("_long"), F.concat(_spans(own, ACCESS, "access"), _spans(own, HEX, "hex"))).otherwise(none)
    known = F.concat(_spans(own, ASSIGN, "assign", group=2, least=LEAST_ASSIGNED), keys)

    def suspected(span: Column) -> Column:
        value = F.substring(own, span["start"] + 1, span["end"] - span["start"])
        apart = ~F.exists(F.col("_known"), lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))
        return apart & _let(
            value, lambda own: _candidate(own) & (_level(own) < F.get(levels, _length_class(F.length(own)))) & ~reads_as_name(own)
        )

    rows = docs.withColumn("_long", own.rlike(RANDOM)).withColumn("_known", known)
    spans = F.concat("_known", F.when(F.col("_long"), F.filter(_random_spans(own), suspected)).otherwise(none))
    return rows.withColumn("secrets", F.array_sort(spans)).drop("_long", "_known")


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with each span, or group of overlapping spans, replaced by a mask."""

    def add(done: Column, span: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        out = F.when(span["start"] >= done["at"], fresh).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(secrets, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, a digest of those spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(kind))).cast("long")

    known = F.filter("secrets", lambda x: x["kind"] != KINDS.index("random"))
    return found.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
