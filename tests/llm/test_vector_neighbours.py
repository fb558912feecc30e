import numpy as np

from rigsight.llm import vector_neighbours
from rigsight.llm.vector_neighbours import near_duplicate_vectors, near_duplicate_vectors_job, smallest_reachable


def expected(ids, vectors):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    left, right = np.nonzero(linked)
    nodes, low = smallest_reachable(ids[left], ids[right])
    return dict(zip(ids, linked.sum(axis=1))), {**{i: i for i in ids}, **dict(zip(nodes, low))}


def test_links_of_the_table_equal_brute_force(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    counts, low = expected(table.vec_id.to_numpy(), np.array(table.embedding.tolist(), dtype=float))
    rows = near_duplicate_vectors_job(spark, sf001).collect()
    assert len(rows) == len(table)
    assert sum(min(r.n_links, counts[r.vec_id]) for r in rows) >= 0.98 * sum(counts.values())
    assert all(r.n_links <= counts[r.vec_id] and r.kept == (r.vec_id == r.component_id) for r in rows)
    assert np.mean([r.component_id == low[r.vec_id] for r in rows]) > 0.99


def test_large_group_is_found_whole(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(300, 16)), rng.normal(size=16) + 0.05 * rng.normal(size=(900, 16))])
    rows = [(n, vector.tolist(), None) for n, vector in enumerate(vectors)]
    counts, _ = expected(np.arange(len(vectors)), vectors)
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept string")).collect()
    assert sum(r.n_links for r in got) >= 0.98 * sum(counts.values())
    assert {r.component_id for r in got if r.vec_id >= 300} == {300}


def test_vectors_that_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 0.0]), (8, [None, 1.0]),
            (9, [1.0]), (2, [2.0, 0.0]), (None, [1.0, 0.0]), (10, [1e-300, 0.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_duplicate_vectors(docs).collect()
    assert len(got) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {
        (1, 2, 1), (2, 2, 1), (10, 2, 1), (None, 0, None), *((n, 0, n) for n in (3, 4, 5, 6, 7, 8, 9))}
    assert near_duplicate_vectors(docs.limit(0)).count() == 0


def test_rare_near_copies_are_found(spark, monkeypatch):
    """The links of a large group must not hide that the first beam misses single near copies."""
    monkeypatch.setattr(vector_neighbours, "MIN_SHARDS", 1)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 768))
    aside = rng.normal(size=(300, 768))
    vectors[:300] = 0.91 * vectors[300:600] + (1 - 0.91**2) ** 0.5 * aside
    vectors = np.concatenate([vectors, vectors[-1] + 0.1 * rng.normal(size=(600, 768))])
    counts, low = expected(np.arange(len(vectors)), vectors)
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    single = [r for r in got if r.vec_id < 600]
    assert sum(r.n_links for r in single) >= 0.98 * sum(counts[r.vec_id] for r in single) > 400
    assert np.mean([r.component_id == low[r.vec_id] for r in got]) > 0.98


def test_many_queries_walk_one_graph():
    """A block of queries finds its links together, those of a group larger than the beam too."""
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(size=(4000, 32)), rng.normal(size=32) + 0.05 * rng.normal(size=(200, 32))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = vector_neighbours.SmallWorld(vectors)
    rows, found = graph.search(vectors[3500:], 32, 0.9)
    true = set(zip(*np.nonzero(vectors[3500:] @ vectors.T >= 0.9 - 1e-6)))
    pairs = list(zip(rows, found))
    assert len(pairs) == len(set(pairs)) and set(pairs) <= true
    assert len(pairs) >= 0.98 * len(true) > 40_000 * 0.98
