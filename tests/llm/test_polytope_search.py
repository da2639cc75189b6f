import numpy as np
import pytest

from inkling.llm import polytope_search
from inkling.llm.polytope_search import Tables, nearest_vectors, rotated

SCHEMA = "vec_id long, embedding array<double>, score string"


def plain_search(rows, queries, nearest):
    """Each query's neighbours by a scan of all rows."""
    usable = {i: np.array(v, dtype=float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for i in queries:
        near = sorted((-(usable[i] * v).sum(), other) for other, v in usable.items() if other != i and len(v) == len(usable[i]))
        out[i] = [(other, -score) for score, other in near[:nearest]]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 20))
    vectors = centres[rng.integers(0, 30, 1500)] + 0.3 * rng.standard_normal((1500, 20))
    vectors[::3] = vectors[0]  # one vector makes up a third of all rows
    vectors[1::50] *= 40  # and some are much longer than the others
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 20, [1.0] * 19 + [None], [1.0] * 19 + [float("nan")], [1.0] * 19 + [float("inf")], [1.0, 2.0], [2.0, 1.0], [-3.0, 0.5]]
    return rows + [(2000 + i, v, "") for i, v in enumerate(odd)] + rows[:40] + [(None, [1.0] * 20, "")]


def test_rotation_keeps_products():
    points = np.random.default_rng(1).standard_normal((9, 20))
    turned = rotated(points, 32, 5)
    assert np.allclose(turned @ turned.T, points @ points.T)


def test_two_rotations_make_one_cell():
    tables = Tables(3, 10**9)
    points = np.random.default_rng(2).standard_normal((50, 3))
    for table in range(3):
        assert (tables.scores(points, table).argmax(1) == tables.cell(points)[:, table]).all()


@pytest.mark.parametrize("crowded", [False, True])
def test_neighbours_match_a_scan(spark, rows, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(polytope_search, "PART_VECTORS", 50)
        monkeypatch.setattr(polytope_search, "BLOCK_QUERIES", 5)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {}
    for row in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    queries = [i for i in range(0, 1500, 20)]
    expected = plain_search(rows, queries, 7)
    assert set(found) == set(queries)
    met = 0
    for i in queries:
        assert len(found[i]) == 7
        true_score = dict(plain_search(rows, [i], 10**6)[i])
        assert all(score == pytest.approx(true_score[other], rel=1e-12) for other, score in found[i])
        assert found[i] == sorted(found[i], key=lambda x: (-x[1], x[0]))
        met += len({other for other, _ in found[i]} & {other for other, _ in expected[i]})
    assert met >= 0.9 * 7 * len(queries)
    # Of many copies of a vector, those with the smallest ids are found.
    copies = [x[0] for x in expected[0]]
    assert copies == [x[0] for x in found[0]]


def test_few_vectors(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    pairs = vectors.where("vec_id >= 2000")
    found = {(row.query_id, row["rank"]): (row.vec_id, row.score) for row in nearest_vectors(pairs, pairs).collect()}
    assert found == {(2006, 1): (2007, 4.0), (2006, 2): (2008, -2.0), (2007, 1): (2006, 4.0), (2007, 2): (2008, -5.5), (2008, 1): (2006, -2.0), (2008, 2): (2007, -5.5)}
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).collect() == []
    assert nearest_vectors(vectors, vectors.limit(0)).collect() == []
