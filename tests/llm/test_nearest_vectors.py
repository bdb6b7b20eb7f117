import numpy as np

from urbansense.llm import nearest_vectors as module
from urbansense.llm.nearest_vectors import nearest_vectors


def brute_force(rows, count):
    good = {k: np.array(v, float) for k, v in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for query in (k for k in good if k % 20 == 0):
        scores = sorted((-float((good[query] * v).sum()), k) for k, v in good.items() if k != query)
        found[query] = [(k, -s) for s, k in scores[:count]]
    return found


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "VECTORS_PER_BLOCK", 700)
    monkeypatch.setattr(module, "QUERIES_PER_BLOCK", 40)
    rng = np.random.default_rng(4)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(rng.standard_normal((2000, 30)))]
    rows[100:400] = [(k, rows[5][1]) for k in range(100, 400)]
    rows += [(2000, None), (2020, [0.0] * 30), (2040, [float("nan")] * 30), (2060, [None] * 30), (2080, [float("inf")] * 30), (2100, []), (None, rows[0][1])]
    found = {}
    for row in nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    expected = brute_force(rows, 20)
    assert found.keys() == expected.keys()
    hits = 0
    for query, near in found.items():
        assert [rank for rank, _, _ in sorted(near)] == list(range(1, 21))
        scores = dict(expected[query])
        hits += sum(k in scores for _, k, _ in near)
        assert all(abs(scores[k] - score) < 1e-9 for _, k, score in near if k in scores)
    assert hits >= 0.98 * 20 * len(expected)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0], 5), (1, [2.0, 1.0], 5), (2, [2.0, 7.0], 5)], "vec_id long, embedding array<float>, id int")
    found = [tuple(row) for row in nearest_vectors(frame, "vec_id = 0").collect()]
    assert found == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert nearest_vectors(frame.limit(0), "vec_id = 0").count() == 0


def test_one_longer_vector_leaves_the_others_in(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [3.0, 7.0]), (3, [9.0, 9.0, 9.0])], "vec_id long, embedding array<double>")
    assert [tuple(row) for row in nearest_vectors(frame, "vec_id = 0").orderBy("rank").collect()] == [(0, 1, 2, 3.0), (0, 2, 1, 2.0)]


def neighbours(spark, rows, queries="vec_id % 20 = 0"):
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), queries).orderBy("query_id", "rank").collect()
    return {k: [row.vec_id for row in found if row.query_id == k] for k in {row.query_id for row in found}}


def test_neighbours_whose_signs_mislead(spark):
    """Most coordinates of the nearest vectors oppose the query's, but one large one outweighs them."""
    small, rng = (0.1 / 63) ** 0.5, np.random.default_rng(2)
    query, near = np.full(64, small), np.full(64, -small)
    query[0] = near[0] = 0.9**0.5
    noise = rng.standard_normal((200, 64))
    noise -= np.outer(noise @ query, query)
    others = 0.5 * query + 0.1 * noise
    turned = np.vstack([[query], near * np.linspace(1, 1.1, 20)[:, None], others]) @ module.rotation(64)
    rows = [(k, v.tolist()) for k, v in enumerate(turned)]
    assert neighbours(spark, rows, "vec_id = 0") == {0: list(range(20, 0, -1))}


def test_very_large_and_single_components(spark):
    rng = np.random.default_rng(3)
    for size, scale in ((8, 1e38), (1, 1.0)):
        rows = [(k, (v * scale).tolist()) for k, v in enumerate(rng.standard_normal((400, size)))]
        assert neighbours(spark, rows) == {query: [k for k, _ in near] for query, near in brute_force(rows, 20).items()}


def test_vectors_of_each_length_find_each_other(spark):
    rows = [(k, [1.0 + k] * (2 + k % 2)) for k in range(0, 6)]
    assert neighbours(spark, rows, "vec_id < 2") == {0: [4, 2], 1: [5, 3]}
