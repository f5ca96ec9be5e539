"""Per-patient roll-ups of long event tables.

All of them group by the patient key. Each is written so that a patient who
owns a large share of the rows never lands whole in one task: "first N"
filters become a partial-then-final window group limit, and the other
reductions are partial aggregates that combine before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import safe_double
from carelens.operators.selection import medians
from carelens.sources.sinks import materialize


def first_n_text(df: DataFrame, key: str, text: str, order: str = "seq", *, n: int = 5,
                 sep: str = " ", out: str = "text") -> DataFrame:
    """Join each key's first ``n`` texts in ``order`` with ``sep``; null keys are dropped.

    Repeated lines count as rows. Only ``n`` rows per key survive the
    map-side limit, so the final collect per key is bounded by ``n``.
    """
    w = Window.partitionBy(key).orderBy(order)
    top = (df.where(F.col(key).isNotNull()).select(key, order, text)
           .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n))
    ordered = F.array_sort(F.collect_list(F.struct("_rn", text)))
    return top.groupBy(key).agg(
        F.array_join(F.transform(ordered, lambda s: s.getField(text)), sep).alias(out))


def any_positive(df: DataFrame, key: str, flag: str, out: str | None = None) -> DataFrame:
    """Per-key maximum of a 0/1 flag over all rows; null keys dropped."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(flag).alias(out or flag)))


def first_valid(name_col: str, wanted: str | Sequence[str], value: Column, order: str) -> Column:
    """Aggregate: the value of the first row (by ``order``) named ``wanted`` whose value is not null.

    ``wanted`` is one exact name or a list of accepted spellings.
    """
    names = [wanted] if isinstance(wanted, str) else list(wanted)
    named = F.col(name_col) == F.lit(names[0]) if len(names) == 1 else F.col(name_col).isin(names)
    hit = named & value.isNotNull()
    return F.min_by(value, F.when(hit, F.col(order)))


def pivot_labs(obs: DataFrame, key: str, labs: Sequence[str], *, name_col: str = "DESCRIPTION",
               value: Column | None = None, order: str = "seq",
               spellings: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Long to wide: one row per observed key, the first parseable value of each lab.

    Lab names match exactly (case and spaces count) unless ``spellings``
    maps a lab to the names accepted for it. ``value`` reads a line's number,
    by default ``VALUE`` as it stands. Every key with any observation gets a
    row; a lab never seen is null.
    """
    spellings = spellings or {}
    parsed = obs.where(F.col(key).isNotNull()).select(
        F.col(key), F.col(name_col), F.col(order),
        (safe_double("VALUE") if value is None else value).alias("_v"))
    return parsed.groupBy(key).agg(
        *[first_valid(name_col, spellings.get(lab, lab), F.col("_v"), order).alias(lab) for lab in labs])


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's exact median over ``df``; an all-null column stays null.

    ``df`` is materialised first, so the median and the fill read it once
    instead of recomputing the roll-up beneath it.
    """
    df = materialize(df)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in medians(df, cols).items()})
