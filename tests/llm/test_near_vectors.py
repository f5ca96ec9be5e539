"""Near vectors against every pair's cosine."""

from __future__ import annotations

import numpy as np

from carelens.llm.near_vectors import near_vector_groups


def brute_force(rows, least=0.95):
    ids = [i for i, _ in rows]
    unit = np.array([np.float32(v) for _, v in rows], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= least
    label = np.array(ids)
    while True:
        new = np.where(linked, label, max(ids)).min(axis=1)
        if (new == label).all():
            return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label, strict=True)}
        label = new


def made_up(seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(200, 64))
    rows = [c for c in centres]
    for c in centres[:60]:
        for _ in range(rng.integers(1, 8)):
            rows.append((c + rng.normal(size=64) * rng.uniform(0, 0.3)) * rng.uniform(0.1, 9))
    rows += [centres[0]] * 50 + [centres[1] + rng.normal(size=64) * 0.02 for _ in range(1200)]
    return [(int(i) * 2, v.tolist()) for i, v in zip(rng.permutation(len(rows)), rows, strict=True)]


def test_links_equal_every_pairs_cosine(spark):
    rows = made_up(1)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, n_links int").repartition(4)
    want = brute_force(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vector_groups(frame).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.998 * sum(n for n, _ in want.values())
    assert sum(got[i] == want[i] for i in want) >= 0.97 * len(want)


def test_odd_rows(spark):
    one = [1.0, 2.0, 3.0]
    rows = [(9, one), (4, [2.0, 4.0, 6.0]), (4, one), (4, one), (5, None), (6, []), (7, [0.0] * 3), (8, [1.0, None, 3.0]),
            (10, [1.0, float("nan"), 3.0]), (11, [float("inf")] * 3), (None, one), (12, [1.0, 2.0]), (13, [1e300, 2e300, 3e300])]
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows)
    assert {r.vec_id for r in got if r.component_id == 4} == {4, 9, 13}
    assert all(r.n_links == 0 and r.kept for r in got if r.vec_id not in (4, 9, 13))
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
