"""As-of joins: what was last known before each event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, readings: DataFrame, values: Sequence[str], *, key: str, at: str,
                  order: str, span: str = "day") -> DataFrame:
    """Add to each event the latest earlier reading of each of ``values``, null if there is none.

    Both tables have ``key`` and the time ``at``. A reading counts strictly before
    an event of the same key; among readings of one time the largest ``order``
    wins, and null values are passed over. Events without a key or time get nulls.

    A key's history is cut into spans of time (any unit of ``date_trunc``). Each
    span is searched on its own, and what earlier spans leave behind is one row
    per span. So a key that holds a large share of all rows is spread over as many
    tasks as it has spans.
    """
    left = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"))
    right = readings.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.col(order).alias("_order"), *values)
    lines = left.unionByName(right, allowMissingColumns=True).withColumn("_span", F.date_trunc(span, "_at"))

    # Of lines at one time events come first, so that they don't see its readings.
    up_to_here = Window.partitionBy("_key", "_span").orderBy("_at", F.col("_event").isNull(), "_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = lines.select("_key", "_span", "_event", *[F.last(v, ignorenulls=True).over(up_to_here).alias(v) for v in values])

    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = lines.where("_key is not null").groupBy("_key", "_span").agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.struct("_at", "_order"))).alias(v) for v in values])
    left_behind = spans.select("_key", "_span", *[F.last(v, ignorenulls=True).over(earlier).alias(f"_old_{v}") for v in values])
    return within.where("_event is not null").join(left_behind, ["_key", "_span"], "left").select(
        "_event.*", *[F.coalesce(v, f"_old_{v}").alias(v) for v in values])
