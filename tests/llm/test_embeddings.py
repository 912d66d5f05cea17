"""Embedding operators against brute force over small whole tables."""

import numpy as np
import pytest

from skymart.llm import jobs, near_vectors, neighbours


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory):
    """Made-up vectors: one tight group of many, pairs around the limit, exact copies and unusable rows."""
    rng = np.random.default_rng(7)
    spread = rng.standard_normal((900, 16))
    tight = rng.standard_normal(16) + 0.08 * rng.standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack((spread, tight, tight[:5], 3 * tight[5:9])))]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [None] + [1.0] * 15),
             (5004, [float("inf")] + [1.0] * 15), (5005, []), (5006, [1.0, 2.0]), (5007, [1.0, 2.1])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def usable(rows):
    good = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and None not in r.embedding}
    return {k: v for k, v in good.items() if np.isfinite(v).all() and v.any()}


def expected_groups(rows):
    good = usable(rows)
    links = {r.vec_id: set() for r in rows}
    for width in {len(v) for v in good.values()}:
        ids = np.array([k for k, v in good.items() if len(v) == width])
        x = np.stack([good[k] for k in ids])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for i, j in np.argwhere(x @ x.T >= 0.95):
            if i != j:
                links[ids[i]].add(ids[j])
    component = {}
    for start in sorted(links):
        queue = [start] if start not in component else []
        while queue:
            if (at := queue.pop()) not in component:
                component[at] = start
                queue += links[at]
    return {k: (len(v), component[k], component[k] == k) for k, v in links.items()}


def found_groups(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_near_vectors_are_the_pairs_that_brute_force_finds(dense, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 300)
    assert found_groups(near_vectors.near_vectors(dense)) == expected_groups(dense.collect())


def test_near_vectors_of_whole_tables(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        assert found_groups(jobs.near_copies_of_embeddings(spark, folder)) == expected_groups(rows)


def recall(rows, found, chosen, k=20):
    good = usable(rows)
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append(r)
    hits = total = 0
    for query in filter(chosen, good):
        others = sorted((-float(good[query] @ v), i) for i, v in good.items() if i != query and len(v) == len(good[query]))[:k]
        own = sorted(by_query.get(query, []), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(others) + 1))
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        assert all(abs(r.score - good[query] @ good[r.vec_id]) < 1e-9 and r.vec_id != query for r in own)
        hits += len({r.vec_id for r in own} & {i for _, i in others})
        total += len(others)
    return hits / max(total, 1)


def test_neighbours_of_whole_tables_are_nearly_all_true_ones(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    assert recall(rows, jobs.nearest_embeddings(spark, odd_dir).collect(), lambda i: i % 20 == 0) >= 0.95


def test_neighbours_across_many_groups(dense, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP", 100)
    found = neighbours.nearest_neighbours(dense, "vec_id % 20 = 0 or vec_id > 4999").collect()
    assert recall(dense.collect(), found, lambda i: i % 20 == 0 or i > 4999) >= 0.9


def test_rounds_go_on_until_lists_settle(spark, monkeypatch):
    """Made-up vectors whose first groups are too small and too few to hold most true neighbours."""
    monkeypatch.setattr(neighbours, "GROUP", 100)
    x = np.random.default_rng(3).standard_normal((3000, 12))
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "id long, vector array<double>")
    graph = neighbours.neighbour_graph(vectors, 12, tables=2)
    lists, further = ({r.id: {n.id for n in r.near} for r in g.collect()} for g in (graph, neighbours._descend(graph, vectors, 12, 30, 15)))
    assert sum(len(near - lists[i]) for i, near in further.items()) <= 0.001 * sum(map(len, further.values()))


@pytest.mark.parametrize("apart", [1, 10])
def test_isolated_vectors_and_small_islands_get_all_their_neighbours(spark, apart):
    """Made-up vectors: fifty point one way, and one or ten of them the other way."""
    rng = np.random.default_rng(5)
    points = np.abs(rng.standard_normal((50 + apart, 6))) + 1
    points[:apart] *= -1
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(rows, "vec_id < 12").orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = points @ points.T
    assert found == {q: sorted(set(range(len(points))) - {q}, key=lambda i: (-scores[q, i], i))[:20] for q in range(12)}
