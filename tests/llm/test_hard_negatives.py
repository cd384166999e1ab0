"""Hard negatives against a full comparison of all made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from supply_metrics.llm.hard_negatives import mine_hard_negatives
from supply_metrics.llm.multi_index import MultiIndex


def brute_force(rows, is_anchor, positives=5, negatives=10):
    usable = [(i, label, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, label, v in rows
              if label is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for a, (anchor, label, query) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(v @ query), i, k) for k, (i, _, v) in enumerate(usable) if len(v) == len(query))
        near = [(i, -s) for s, i, k in scored if usable[k][1] == label and k != a][:positives]
        for positive, best in near:
            hard = [(i, -s) for s, i, k in scored if usable[k][1] != label and 30 * best <= -100 * s <= 90 * best][:negatives]
            out += [(anchor, positive, rank, i, best, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [250_000, 40])
def test_equals_brute_force(spark, shard_rows):
    random = np.random.default_rng(7)
    centres = random.normal(size=(12, 9))
    rows = [(i, int(random.integers(4)), (centres[random.integers(12)] + random.normal(scale=0.4, size=9)).tolist()) for i in range(900)]
    rows += [(1000, 1, rows[0][2]), (1001, 2, rows[0][2]), (1001, 2, rows[0][2]), (1010, None, rows[0][2]), (1020, 1, None), (1030, 1, [1.0, None] * 4),
             (1040, 1, [float("nan")] * 9), (1050, 1, [float("inf")] * 9), (1060, 1, [0.0] * 9), (1070, 3, [1.0, 2.0]), (1071, 2, [0.5, 0.5]), (1072, 3, [1.0, 0.1]),
             (1080, 1, []), (-10, 2, rows[5][2])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<float>, row int").repartition(5)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, shard_rows=shard_rows)
    exact = [(i, label, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    assert sorted(map(tuple, got.collect())) == brute_force(exact, lambda i: i % 10 == 0)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0


def test_bounds_hold_and_all_rows_are_visited():
    random = np.random.default_rng(1)
    vectors, query = random.normal(size=(5000, 16)), random.normal(size=16)
    steps = list(MultiIndex(vectors).search(query))
    for k, (_, _, bound) in enumerate(steps[:-1]):
        assert max(scores.max() for _, scores, _ in steps[k + 1:]) <= bound
    assert sorted(np.concatenate([rows for rows, *_ in steps])) == list(range(5000))
