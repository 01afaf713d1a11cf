"""Fixed-point display text, rounded half to even from a double's exact binary value.

``format_number`` rounds the shortest decimal form of a double, which can
disagree with the exact value on ties (5e-05 is slightly above 0.00005 in
binary, so it rounds up to 0.0001).  Values clear of a tie are rounded from
the double product directly; near ties the double is split exactly into an
integer mantissa and a power of two, and the rounding is decided with
decimal integer arithmetic.  All of it is native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude the integer arithmetic fits in 64-bit results for up
# to four decimals.  From there to 2^53 the fraction has at most six binary
# digits, and from 2^53 on every double is a whole number.
_EXACT_LIMIT = 1e14

# Whole numbers beyond 64 bits are kept as groups of twelve decimal digits,
# the lowest first, and doubled sixteen times in a step.
_GROUP_DIGITS = 12
_GROUP = 10**_GROUP_DIGITS
_STEP_BITS = 16


def _whole_digits(a: Column) -> Column:
    """Every decimal digit of a whole double of 2^53 or more."""
    k = (F.floor(F.log2(a)) - 53).cast("int")
    mantissa = (a / F.pow(F.lit(2.0), k)).cast("long")
    group = F.lit(_GROUP).cast("long")

    def times(groups: Column, factor: Column) -> Column:
        def add(done: Column, digits: Column) -> Column:
            value = digits * factor + done["carry"]
            return F.struct(
                F.call_function("div", value, group).alias("carry"), F.concat(done["groups"], F.array(value % group)).alias("groups")
            )

        start = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<long>").alias("groups"))
        return F.aggregate(groups, start, add, lambda done: F.concat(done["groups"], F.array(done["carry"])))

    first = F.array(mantissa % group, F.call_function("div", mantissa, group))
    rest = times(first, F.call_function("shiftleft", F.lit(1).cast("long"), k % _STEP_BITS))
    steps = F.array_repeat(F.lit(1 << _STEP_BITS).cast("long"), F.floor(k / _STEP_BITS).cast("int"))
    groups = F.aggregate(steps, rest, times)
    text = F.array_join(F.transform(F.reverse(groups), lambda g: F.lpad(g.cast("string"), _GROUP_DIGITS, "0")), "")
    return F.ltrim(text, F.lit("0"))


def _large(a: Column, d: int) -> Column:
    """Digits of a double of 1e14 or more with ``d`` decimals."""
    whole = F.floor(a) if d else F.rint(a)
    units = F.rint((a - whole) * F.lit(float(10**d))).cast("long") if d else F.lit(0).cast("long")
    carried = whole.cast("long") + F.call_function("div", units, F.lit(10**d).cast("long"))
    point = F.concat(F.lit("."), F.lpad((units % F.lit(10**d)).cast("string"), d, "0")) if d else F.lit("")
    zeros = "." + "0" * d if d else ""
    return F.when(a < F.lit(2.0**53), F.concat(carried.cast("string"), point)).otherwise(F.concat(_whole_digits(a), F.lit(zeros)))


def _pow2_decimal(k: Column) -> Column:
    """2^k as DECIMAL(38,0), exact for 0 <= k <= 124."""
    one = F.lit(1).cast("long")
    lo = F.call_function("shiftleft", one, F.least(k, F.lit(62)))
    hi = F.call_function("shiftleft", one, F.greatest(k - 62, F.lit(0)))
    return lo.cast("decimal(38,0)") * hi.cast("decimal(38,0)")


def format_fixed(x: Column | str, decimals: int) -> Column:
    """Text of ``x`` with ``decimals`` places, as Python's ``f"{x:.{d}f}"`` prints it.

    NaN and infinities print as 'nan', 'inf' and '-inf'; null stays null.
    """
    x = F.col(x) if isinstance(x, str) else x
    d = int(decimals)
    scale = 10**d
    a = F.abs(x)
    # Exponent estimate with margin: m = a * 2^k is an integer below 2^55.
    k = (F.lit(54) - F.floor(F.log2(a))).cast("int")
    m = (a * F.pow(F.lit(2.0), k)).cast("long")
    p = m.cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    q = _pow2_decimal(k)
    r = F.call_function("div", p, q)
    rem = p - r.cast("decimal(38,0)") * q
    twice = rem * F.lit(2).cast("decimal(38,0)")
    rounded = (
        F.when(twice > q, r + 1)
        .when((twice == q) & (r % 2 == 1), r + 1)
        .otherwise(r)
    )
    # Fast path: below 2^40 the double product r = a * 10^d is within 2^-13
    # of the exact one, so unless its fraction is within 2^-12 of one half,
    # floor(r + 0.5) is the exactly rounded result.  Near-ties and large
    # values take the exact decimal path above.
    r_approx = a * F.lit(float(scale))
    frac = r_approx - F.floor(r_approx)
    fast = (r_approx < F.lit(float(2**40))) & (F.abs(frac - F.lit(0.5)) > F.lit(2.0**-12))
    # Below half a unit of the last place the result is zero.
    units = (
        F.when(a < F.lit(0.5 / scale), F.lit(0).cast("long"))
        .when(fast, F.floor(r_approx + F.lit(0.5)).cast("long"))
        .otherwise(rounded)
    )
    if d > 0:
        digits = F.concat(
            F.call_function("div", units, F.lit(scale).cast("long")).cast("string"),
            F.lit("."),
            F.lpad((units % F.lit(scale)).cast("string"), d, "0"),
        )
    else:
        digits = units.cast("string")
    negative = (x < 0) | ((x == 0) & x.cast("string").startswith("-"))
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(a < F.lit(_EXACT_LIMIT), F.concat(sign, digits))
        .otherwise(F.concat(sign, _large(a, d)))
    )
