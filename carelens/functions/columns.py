"""Column expressions shared by the feature, vector and scoring jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lab value or uploaded number counts when, once surrounding white space is
# removed, it is an optional sign, digits with an optional fraction (or a dot
# and digits) and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Unicode white space, as used when deciding whether a text part is blank.
_EDGE_SPACE = r"^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$"
_NON_SPACE = r"[^\s\p{Z}\x{1c}-\x{1f}\x{85}]"

_INF = float("inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, non-breaking spaces...)."""
    return F.regexp_replace(col_of(c).cast("string"), _EDGE_SPACE, "")


def safe_double(c: str | Column) -> Column:
    """Read text as a finite double, or null.

    Accepts only plain decimal notation: ``NaN``, ``inf``, ``12,4``, ``1_0``,
    ``1d``, ``<0.5``, blanks and words all become null, unlike a bare
    ``try_cast`` which accepts several of them.
    """
    text = strip_space(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


# Micromoles a litre of creatinine in one milligram a decilitre.
CREATININE_UMOL_PER_MG = 88.4


def lab_value() -> Column:
    """An observation line's ``VALUE`` as a finite double or null, creatinine in mg/dL.

    Creatinine in umol/L (in any case, edge spaces aside) is converted; any other
    or no unit leaves a value as it is.
    """
    value = safe_double("VALUE")
    other_unit = (F.col("DESCRIPTION") == "Creatinine") & (F.lower(strip_space("UNITS")) == "umol/l")
    return F.when(other_unit, value / CREATININE_UMOL_PER_MG).otherwise(value)


def is_blank(c: str | Column) -> Column:
    """True when the text is null or holds only white space."""
    col = col_of(c)
    return col.isNull() | ~col.rlike(_NON_SPACE)


def text_columns(df: DataFrame, fragments: Sequence[str]) -> list[str]:
    """Columns, in schema order, whose upper-cased name contains any fragment."""
    frags = [f.upper() for f in fragments]
    return [c for c in df.columns if any(f in c.upper() for f in frags)]


def row_text(df: DataFrame, fragments: Sequence[str], default: str = "") -> Column:
    """Space-join the text columns picked by ``fragments``; null parts read as ''.

    A null part keeps its separator, so ``('ICU consult', NULL)`` gives
    ``'ICU consult '``. With no matching column every row gets ``default``.
    """
    cols = text_columns(df, fragments)
    if not cols:
        return F.lit(default)
    return F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def icu_flag(df: DataFrame, class_col: str = "ENCOUNTERCLASS",
             description_col: str = "DESCRIPTION", pattern: str = "icu") -> Column:
    """1 for an inpatient encounter whose description mentions ``pattern``, else 0.

    The class must equal ``inpatient`` once lower-cased (no trimming); the
    description test is a plain lower-case substring test, so it also fires on
    words such as "Ventricular". Nulls and missing columns give 0.
    """
    if class_col not in df.columns or description_col not in df.columns:
        return F.lit(0)
    hit = (F.lower(F.col(class_col)) == "inpatient") & F.lower(F.col(description_col)).contains(pattern)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def icu_word_flag(pattern: str = r"(?<![\p{L}\p{M}\p{N}_])(icu|intensive[\s\p{Z}\x{1c}-\x{1f}\x{85}]+care)(?![\p{L}\p{M}\p{N}_])") -> Column:
    """1 for an inpatient encounter whose description names intensive care as words of their own, else 0.

    Case doesn't matter. Words such as "Ventricular" or "ICUs" don't count, nor do null classes or descriptions.
    """
    hit = (F.lower("ENCOUNTERCLASS") == "inpatient") & F.col("DESCRIPTION").rlike(f"(?iu){pattern}")
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def join_nonblank(*parts: str | Column, sep: str = ". ") -> Column:
    """Join the parts that are neither null nor white space only; kept parts are not trimmed."""
    return F.concat_ws(sep, *[F.when(~is_blank(p), col_of(p)) for p in parts])


def cosine_distance(a: str | Column, b: str | Column) -> Column:
    """``1 - a.b / (|a| |b|)`` over two numeric arrays, clamped to [0, 2].

    A null or zero-norm side gives null. The kNN operator computes the same
    quantity in NumPy blocks; this form is for small probes and checks.
    """
    a, b = col_of(a), col_of(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    raw = F.lit(1.0) - F.try_divide(dot, na * nb)
    return F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.lit(2.0)))


def max_normalize(c: str | Column, maximum: Column) -> Column:
    """Value (0 when missing) over a table-wide maximum; null when the maximum is 0 or null."""
    return F.try_divide(F.coalesce(col_of(c), F.lit(0.0)), F.nullif(maximum, F.lit(0.0)))


def pair_risk(creatinine: str | Column, wbc: str | Column, distance: str | Column,
              max_creatinine: Column, max_wbc: Column) -> Column:
    """One neighbour's share of the neighbour-based ICU risk score.

    ``(creatinine / max + wbc / max + (1 - distance)) / 3`` with the
    neighbour's labs, missing labs read as 0; not clamped.
    """
    return (max_normalize(creatinine, max_creatinine) + max_normalize(wbc, max_wbc)
            + (F.lit(1.0) - col_of(distance))) / F.lit(3.0)


def threshold_flag(score: str | Column, at: float = 0.5) -> Column:
    """Inclusive threshold; a null score gives a null flag."""
    return col_of(score) >= F.lit(at)


def render_prompt(parts: Iterable[str | Column]) -> Column:
    """Concatenate literal text and columns; any null part makes the prompt null."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def record_json(*cols: str) -> Column:
    """Serialise the given columns, arrays included, as one JSON object."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def seeded_hash(key: str | Column, seed: int) -> Column:
    """A repeatable pseudo-random 64-bit value per key, independent of partitioning."""
    return F.xxhash64(F.lit(seed), col_of(key).cast("string"))
