"""Near vectors against brute force over vectors built here."""

import numpy as np
import pytest

from rankwise.llm import near_vectors


@pytest.mark.parametrize("block", [7, 1024])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(250, 24))
    for i in range(100):  # near copies, some of them around the threshold
        vectors[i] = vectors[100 + i % 12] + rng.normal(size=24) * rng.choice([0.1, 0.3, 0.45])
    vectors[240:] = vectors[3]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1e200, 1e200]]
    rows += [(300 + i, v, 1) for i, v in enumerate(odd)] + [(None, vectors[3].tolist(), 1)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")).collect()
    got = {r.vec_id: r for r in found}
    assert len(found) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in [*range(300, 307), None])
    count = np.array([got[i].n_links for i in range(250)])
    want = linked.sum(axis=1) - 1
    assert (count <= want).all() and count.sum() >= 0.95 * want.sum() > 500
    assert all(got[i].component_id <= i and got[i].kept == (got[i].component_id == i) for i in range(250))
    assert len({got[i].component_id for i in range(240, 250)}) == 1


def test_empty_table(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("crowd", [0.0, 0.7, 0.8])
def test_recall_where_a_third_of_all_vectors_share_a_direction(spark, crowd):
    """Pairs at a cosine of 0.91 among 6,000 vectors, against brute force: links and components."""
    rng = np.random.default_rng(int(crowd * 10))
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = unit(rng.normal(size=(6000, 64)))
    rest = vectors[:2000] * (np.arange(64) > 0)                   # what differs inside the crowd
    rest = unit(rest)
    part = (0.91 - crowd) / (1 - crowd)                          # cosine of the rests of a pair
    other = rng.normal(size=(1000, 64)) * (np.arange(64) > 0)
    other -= (other * rest[:1000]).sum(axis=1, keepdims=True) * rest[:1000]
    rest[1000:] = part * rest[:1000] + np.sqrt(1 - part**2) * unit(other)
    vectors[:2000] = np.sqrt(crowd) * (np.arange(64) == 0) + np.sqrt(1 - crowd) * rest
    linked = vectors @ vectors.T >= 0.9
    want = linked.sum(axis=1) - 1
    found = near_vectors.near_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")).collect()
    got = {r.vec_id: r for r in found}
    count = np.array([got[i].n_links for i in range(6000)])
    assert (count <= want).all() and count.sum() >= 0.9 * want.sum() and want.sum() >= 2000
    # each pair is a component of its own, unless a link leads on from it
    assert np.mean([got[i].component_id == got[i + 1000].component_id for i in range(1000)]) >= 0.88
