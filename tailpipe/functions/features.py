"""Feature vectors, training eligibility and exclusion reasons as native expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailpipe.schema import FEATURES, FLAG_FEATURES, FUEL_LETTERS, LABEL, NUMERIC_FEATURES

_MAX_DOUBLE = 1.7976931348623157e308

# Exclusion classes, in the order they are tested; the first match wins.
NULL_FEATURE = "null_feature"
NONFINITE_FEATURE = "nonfinite_feature"
NULL_LABEL = "null_label"
NONFINITE_LABEL = "nonfinite_label"
TRAINABLE = "trainable"
EXCLUSION_REASONS = [NULL_FEATURE, NONFINITE_FEATURE, NULL_LABEL, NONFINITE_LABEL]


def is_finite(c: Column | str) -> Column:
    """True for a non-null, finite double; false for null, NaN and infinities.

    Spark orders NaN above every number, so one range test rejects NaN and
    both infinities, and the expression stays inside generated code.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.between(-_MAX_DOUBLE, _MAX_DOUBLE), F.lit(False))


def feature_columns(numeric: Sequence[str] = NUMERIC_FEATURES, flags: Sequence[str] = FLAG_FEATURES) -> list[Column]:
    """The ten features as doubles, flags as 1.0 / 0.0 (null stays null)."""
    return [F.col(c).cast("double") for c in numeric] + [F.col(c).cast("double") for c in flags]


def feature_array(numeric: Sequence[str] = NUMERIC_FEATURES, flags: Sequence[str] = FLAG_FEATURES) -> Column:
    """The ten features as an array of doubles."""
    return F.array(*feature_columns(numeric, flags))


def any_null(cols: Sequence[str]) -> Column:
    """True when any listed column is null."""
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()


def all_present(cols: Sequence[str] = FEATURES) -> Column:
    """All listed columns non-null: the trainer's input filter (NaN passes)."""
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def trainable(numeric: Sequence[str] = NUMERIC_FEATURES, flags: Sequence[str] = FLAG_FEATURES, label: str = LABEL) -> Column:
    """A row can be trained on: ten features and the label present and finite."""
    cond = is_finite(label)
    for c in numeric:
        cond = cond & is_finite(c)
    for c in flags:
        cond = cond & F.col(c).isNotNull()
    return cond


def _nonfinite_feature(numeric: Sequence[str]) -> Column:
    cond = ~is_finite(numeric[0])
    for c in numeric[1:]:
        cond = cond | ~is_finite(c)
    return cond


def exclusion_class(numeric: Sequence[str] = NUMERIC_FEATURES, flags: Sequence[str] = FLAG_FEATURES, label: str = LABEL) -> Column:
    """One class per row, first match wins, ``trainable`` when none applies."""
    feats = list(numeric) + list(flags)
    return (
        F.when(~all_present(feats), F.lit(NULL_FEATURE))
        .when(_nonfinite_feature(numeric), F.lit(NONFINITE_FEATURE))
        .when(F.col(label).isNull(), F.lit(NULL_LABEL))
        .when(~is_finite(label), F.lit(NONFINITE_LABEL))
        .otherwise(F.lit(TRAINABLE))
    )


def exclusion_reasons(numeric: Sequence[str] = NUMERIC_FEATURES, flags: Sequence[str] = FLAG_FEATURES, label: str = LABEL) -> Column:
    """Every reason that applies, in the fixed order; empty for a clean row.

    A null feature is not also reported as non-finite: only present double
    features are tested for NaN and infinities.
    """
    feats = list(numeric) + list(flags)
    nonfinite = None
    for c in numeric:
        term = F.col(c).isNotNull() & ~is_finite(c)
        nonfinite = term if nonfinite is None else (nonfinite | term)
    return F.array_compact(
        F.array(
            F.when(~all_present(feats), F.lit(NULL_FEATURE)),
            F.when(nonfinite, F.lit(NONFINITE_FEATURE)),
            F.when(F.col(label).isNull(), F.lit(NULL_LABEL)),
            F.when(F.col(label).isNotNull() & ~is_finite(label), F.lit(NONFINITE_LABEL)),
        )
    )


def fuel_class(flags: Sequence[str] = FLAG_FEATURES, letters: Sequence[str] = FUEL_LETTERS) -> Column:
    """Letter of the single true fuel flag, 'none' for no flag, 'multi' for several."""
    n_set = sum_flags(flags)
    single = F.coalesce(*[F.when(F.col(f), F.lit(letter)) for f, letter in zip(flags, letters)])
    return F.when(n_set == 0, F.lit("none")).when(n_set == 1, single).otherwise(F.lit("multi"))


def sum_flags(flags: Sequence[str] = FLAG_FEATURES) -> Column:
    """Number of true flags."""
    total = F.col(flags[0]).cast("int")
    for f in flags[1:]:
        total = total + F.col(f).cast("int")
    return total


def set_fuel_letters(flags: Sequence[str] = FLAG_FEATURES, letters: Sequence[str] = FUEL_LETTERS) -> Column:
    """Letters of the true flags concatenated in vocabulary order ('' for none)."""
    return F.concat(*[F.when(F.col(f), F.lit(letter)).otherwise(F.lit("")) for f, letter in zip(flags, letters)])
