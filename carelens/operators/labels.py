"""Training labels and the repeatable holdout split."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import seeded_hash

DEMO_SOURCE = "icu_admit_demo"
REAL_SOURCE = "icu_admit"


def effective_label(df: DataFrame, label: str = "icu_admit", *, wbc: float = 12.0,
                    creatinine: float = 2.0) -> DataFrame:
    """Add ``label`` (int) and ``label_source``.

    When the table holds no positive label (all zero or null), the label is
    a demonstration rule, ``WBC > wbc OR Creatinine > creatinine`` with a
    missing lab counting as false; otherwise it is the real label with null
    read as 0.
    """
    positives = df.select(F.coalesce(F.sum(label), F.lit(0))).scalar()
    use_demo = positives == F.lit(0)
    demo = F.when((F.col("WBC") > F.lit(wbc)) | (F.col("Creatinine") > F.lit(creatinine)), 1).otherwise(0)
    real = F.coalesce(F.col(label), F.lit(0)).cast("int")
    return df.withColumns({
        "label": F.when(use_demo, demo).otherwise(real).cast("int"),
        "label_source": F.when(use_demo, F.lit(DEMO_SOURCE)).otherwise(F.lit(REAL_SOURCE)),
    })


def holdout_split(df: DataFrame, key: str = "patient_id", *, test: float = 0.2, seed: int = 42,
                  accuracy: int = 10000) -> DataFrame:
    """Add ``in_test``: true for exactly ``ceil(test * n)`` rows chosen by a seeded hash of the key.

    The rows with the smallest hashes form the test part, so the choice is
    unstratified, repeatable and independent of partitioning. The cut is
    found without a global sort: an approximate quantile brackets it, and
    only the rows inside the bracket (a small share set by ``accuracy``)
    are ranked exactly.
    """
    scored = df.withColumn("_h", seeded_hash(key, seed))
    n = scored.count()
    cut = math.ceil(round(test * n, 9))
    if cut <= 0 or cut >= n:
        return scored.withColumn("in_test", F.lit(cut >= n and n > 0)).drop("_h")
    slack = n / accuracy + 1
    lo_q, hi_q = max(0.0, (cut - slack) / n), min(1.0, (cut + slack) / n)
    lo, hi = scored.select(F.percentile_approx("_h", [lo_q, hi_q], accuracy)).first()[0]
    below = scored.where(F.col("_h") < F.lit(lo)).count()
    band = scored.where(F.col("_h").between(lo, hi))
    need = cut - below
    if need < 0 or band.count() < need:
        band, need, lo = scored, cut, None
    chosen = (band.select(key, "_h").orderBy("_h", key).limit(need)
              .select(F.col(key).alias("_k"), F.lit(True).alias("_chosen")))
    below_cut = F.col("_h") < F.lit(lo) if lo is not None else F.lit(False)
    out = scored.join(chosen, scored[key] == chosen["_k"], "left")
    return out.withColumn("in_test", below_cut | F.coalesce(F.col("_chosen"), F.lit(False))) \
        .drop("_h", "_k", "_chosen")
