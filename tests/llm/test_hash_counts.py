"""The sketch that tells which items may repeat."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from carelens.llm.hash_counts import may_repeat, repeated_items


def test_no_repeated_item_is_missed(spark):
    # Items 0 to 999 are named twice, in different rows; the others once.
    rows = spark.range(3000).select(F.when(F.col("id") < 2000, F.col("id") % 1000).otherwise(F.col("id")).alias("item")).repartition(5)

    def hashes_of(item):
        return np.array([item], np.uint64) * np.uint64(0x9E3779B97F4A7C15) if item is not None else np.zeros(0, np.uint64)

    for slots, least, most in ((1 << 20, 0, 5), (1 << 16, 0, 100)):
        bitmap = repeated_items(rows, hashes_of, slots=slots, buffer=100)
        found = [bool(may_repeat(bitmap, hashes_of(i))[0]) for i in range(3000)]
        assert all(found[:1000]) and least <= sum(found[2000:]) <= most
    assert not repeated_items(rows.limit(0), hashes_of, slots=1 << 16).any()
