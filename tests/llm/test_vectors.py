"""Hard negatives against an exhaustive search, and nearest neighbours against all cosines."""

import numpy as np
from pyspark.sql import functions as F

from orderloom.llm.hard_negatives import mine_hard_negatives, products
from orderloom.llm.neighbour_graph import nearest_neighbours

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<double>, label int, v string, n int, rank int"


def test_packed_products_are_exact() -> None:
    rng = np.random.default_rng(1)
    for low, high in ((-3, 4), (-300, 300), (5, 6), (-(2**29), 2**29), (2**30, 2**31 - 1)):
        anchors, rows = rng.integers(low, high, (4, 6)), rng.integers(low, high, (50, 6))
        assert (np.array(list(products(anchors, rows))) == anchors @ rows.T).all()


def odd_rows(first: int) -> list[tuple]:
    """Rows that no result may hold: vectors or labels that cannot be compared."""
    vectors = [None, [], [None, 1.0, 0.0, 0.0], [NAN, 1.0, 0.0, 0.0], [INF, 1.0, 0.0, 0.0]]
    return [(first + i, v, 1, "x", 1, 1) for i, v in enumerate(vectors)]


def test_hard_negatives_equal_an_exhaustive_search(spark) -> None:
    rng = np.random.default_rng(2)
    vectors = np.round(rng.standard_normal((160, 4)), 1)  # coarse, so that scores tie
    vectors[40:60] = vectors[3]
    labels = rng.integers(0, 3, 160)
    rows = [(i, v.tolist(), int(k), "x", 1, 1) for i, (v, k) in enumerate(zip(vectors, labels))]
    other = [(900, [1.0, 2.0], 1, "x", 1, 1), (901, [1.0, 1.9], 1, "x", 1, 1), (902, [1.0, 1.8], 2, "x", 1, 1)]
    unlabelled = [(700, [1.0, 0.0, 0.0, 0.0], None, "x", 1, 1), (None, [1.0, 0.0, 0.0, 0.0], 1, "x", 1, 1)]
    df = spark.createDataFrame(rows + odd_rows(600) + other + unlabelled, SCHEMA)
    got = {tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()}
    whole, expected = np.floor(256 * vectors).astype(int), {(900, 901, 1, 902, 256 * 256 + 512 * 486, 256 * 256 + 512 * 460)}
    for a in range(0, 160, 10):
        score = whole @ whole[a]
        order = np.lexsort((np.arange(160), -score)).tolist()
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]][:5]
            expected |= {(a, p, k, j, int(score[p]), int(score[j])) for k, j in enumerate(fit, 1)}
    assert got == expected


def test_no_anchors_no_rows(spark) -> None:
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []
    assert nearest_neighbours(empty, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0, 2.0], 0, "x", 1, 1)], SCHEMA)
    assert mine_hard_negatives(one, F.lit(True)).collect() == []
    assert nearest_neighbours(one, F.lit(True)).collect() == []


def test_nearest_neighbours_against_all_cosines(spark) -> None:
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 24))
    vectors[100:400] = vectors[7]  # one vector many times
    vectors[400:700] = vectors[8] + rng.standard_normal((300, 24)) / 1000  # and one almost
    vectors[5] = 2 * vectors[7]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0, "x", 1, 1) for i, v in enumerate(vectors)]
    other = [(9000, [1.0, 2.0], 1, "x", 1, 1), (9010, [-2.0, 1.0], 1, "x", 1, 1), (8000, [0.0] * 24, 1, "x", 1, 1)]
    found = nearest_neighbours(spark.createDataFrame(rows + odd_rows(7000) + other, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    by: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by.setdefault(r.query_id, []).append(r)
    assert [(r.vec_id, r.score) for r in by.pop(9000)] == [(9010, 0.0)] and by.pop(9010)[0].vec_id == 9000
    assert sorted(by) == list(range(0, 3000, 10))
    hits = 0
    for q, own in by.items():
        cosines = units @ units[q]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and q not in {r.vec_id for r in own}
        assert np.allclose([r.score for r in own], cosines[[r.vec_id for r in own]])
        cosines[q] = -2
        hits += sum(cosines[r.vec_id] >= np.sort(cosines)[-5] - 1e-12 for r in own)
    assert hits >= 0.95 * 5 * len(by)
    assert [r.vec_id for r in by[200]] == [5, 7, 100, 101, 102]  # copies: the smallest ids
