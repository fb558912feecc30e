"""Near-duplicate embeddings from navigable small-world graphs.

Each shard of the vectors gets a graph with two levels: hubs lead to the right region, and links
join every vector to its neighbours.  Every two shards meet once: the vectors of one walk the graph
of the other, many side by side, and a link counts for both its ends.  A search follows all
links above the threshold, so a large group is found whole.  An audit of every graph, with probes
whose neighbours are known, widens its beam until recall is high enough.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm.components import connected_components
from rigsight.session import ship_package, stored
from rigsight.sources.tables import read_table

COSINE = 0.9
MIN_SHARDS, SHARD_VECTORS = 6, 50_000
DEGREE, BUILD_BEAM, SEARCH_BEAM = 12, 32, 16
#: Links that a vector may gather before they are thinned out to twice ``DEGREE``.
MOST_LINKS = 32
#: Vectors on the upper level, and vectors that join the graph at once.
HUBS, JOINING = 512, 1024
#: Nodes of a beam that a step expands.
EXPANDED = 8
#: Marks of seen nodes that a block of queries may hold, and pairs that are compared at once.
MARKS, PAIRS = 1 << 25, 1 << 17
#: Probes that audit each graph, and the mean share of a probe's true links that must be found.
PROBES, RECALL = 500, 0.98


class SmallWorld:
    """A graph over unit vectors that many queries walk side by side.

    The first vectors, in random order, are the hubs.  Row ``node`` of ``links`` holds the node's neighbours, filled up with -1.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.vectors = vectors[self.order].astype(np.float32)
        self.links = np.full((len(vectors) + 1, MOST_LINKS), -1, dtype=np.int32)  # the last row stands for no node
        self.size = 0
        while self.size < len(vectors):
            self._join(min(len(vectors), self.size + min(JOINING, max(self.size, HUBS))))

    def _similar(self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Similarity of ``queries[row]`` to each node."""
        return np.concatenate([np.einsum("ij,ij->i", queries[rows[at : at + PAIRS]], self.vectors[nodes[at : at + PAIRS]])
                               for at in range(0, len(rows), PAIRS)] or [np.empty(0, dtype=np.float32)])

    def _walk(self, queries: np.ndarray, beam: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``beam`` nodes nearest to each query and their scores, best first, and all pairs met with at least ``threshold``.

        A pair is query * (size + 1) + node.
        """
        count, width = len(queries), self.size + 1
        seen = np.zeros((count, width), dtype=bool)
        seen[:, -1] = True
        scores = np.full((count, beam), -np.inf, dtype=np.float32)
        nodes = np.full((count, beam), -1, dtype=np.int32)
        hubs = queries @ self.vectors[: min(HUBS, self.size)].T
        first = np.argsort(-hubs, axis=1)[:, :beam]
        nodes[:, : first.shape[1]], scores[:, : first.shape[1]] = first, np.take_along_axis(hubs, first, axis=1)
        np.put_along_axis(seen, first, True, axis=1)
        rows, found = np.nonzero(hubs >= threshold)
        seen[rows, found] = True
        met = [rows * width + found]
        open_ = nodes >= 0
        active = np.arange(count)
        while len(active):
            own = open_[active]
            chosen = np.argsort(~own, axis=1, kind="stable")[:, :EXPANDED]
            expanded = np.where(np.take_along_axis(own, chosen, axis=1), np.take_along_axis(nodes[active], chosen, axis=1), -1)
            np.put_along_axis(own, chosen, False, axis=1)
            near = np.sort(self.links[expanded].reshape(len(active), -1), axis=1)
            fresh = ~seen[active[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            rows, places = np.nonzero(fresh)
            found = near[rows, places]
            seen[active[rows], found] = True
            score = self._similar(queries, active[rows], found)
            met.append((active[rows] * width + found)[score >= threshold])
            reached = np.full(near.shape, -np.inf, dtype=np.float32)
            reached[rows, places] = score
            score = np.concatenate([scores[active], reached], axis=1)
            best = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(score, best, axis=1), axis=1), axis=1)
            scores[active] = np.take_along_axis(score, best, axis=1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], near], axis=1), best, axis=1)
            open_[active] = np.take_along_axis(np.concatenate([own, fresh], axis=1), best, axis=1)
            active = active[open_[active].any(axis=1)]
        nodes[scores == -np.inf] = -1
        met.append(self._flood(queries, np.setdiff1d(np.concatenate(met), np.arange(count)[:, None] * width + nodes), seen, threshold))
        return nodes, scores, np.concatenate(met)

    def _flood(self, queries: np.ndarray, pairs: np.ndarray, seen: np.ndarray, threshold: float) -> np.ndarray:
        """Follow the links of groups that are larger than the beam."""
        width, marks = seen.shape[1], seen.reshape(-1)
        waiting, met = [pairs], [pairs[:0]]
        while waiting:
            pairs = waiting.pop()
            if len(pairs) > PAIRS:
                waiting.append(pairs[PAIRS:])
            rows, nodes = np.divmod(pairs[:PAIRS], width)
            near = self.links[nodes]
            reached = (rows[:, None] * width + near)[near >= 0]
            reached = np.unique(reached[~marks[reached]])
            marks[reached] = True
            reached = reached[self._similar(queries, *np.divmod(reached, width)) >= threshold]
            if len(reached):
                met.append(reached)
                waiting.append(reached)
        return np.concatenate(met)

    def _spread(self, nodes: np.ndarray, scores: np.ndarray, degree: int) -> np.ndarray:
        """Of each row's nodes, best first: those in different directions, then the nearest of the others."""
        among = self.vectors[nodes]
        among = among @ among.transpose(0, 2, 1)
        chosen = np.zeros(nodes.shape, dtype=bool)
        closest = np.full(nodes.shape, -np.inf, dtype=np.float32)  # to a chosen node
        for place in range(nodes.shape[1]):
            chosen[:, place] = (closest[:, place] <= scores[:, place]) & (chosen.sum(axis=1) < degree) & (nodes[:, place] >= 0)
            closest = np.where(chosen[:, place, None], np.maximum(closest, among[:, place]), closest)
        kept = np.argsort(np.where(nodes < 0, 2, ~chosen), axis=1, kind="stable")[:, :degree]
        return np.take_along_axis(nodes, kept, axis=1)

    def _join(self, end: int) -> None:
        """Link the vectors up to ``end`` with those in the graph and with each other."""
        start, new = self.size, self.vectors[self.size : end]
        among = new @ new.T
        np.fill_diagonal(among, -np.inf)
        nodes = np.argsort(-among, axis=1)[:, : min(BUILD_BEAM, len(new) - 1)]
        scores = np.take_along_axis(among, nodes, axis=1)
        nodes = nodes + start
        if start:
            step = max(1, MARKS // start)
            known = [self._walk(new[at : at + step], BUILD_BEAM, 2.0)[:2] for at in range(0, len(new), step)]
            nodes = np.concatenate([nodes, np.concatenate([part[0] for part in known])], axis=1)
            scores = np.concatenate([scores, np.concatenate([part[1] for part in known])], axis=1)
        best = np.argsort(-scores, axis=1)[:, :BUILD_BEAM]
        chosen = self._spread(np.take_along_axis(nodes, best, axis=1), np.take_along_axis(scores, best, axis=1), DEGREE)
        self.links[start:end, : chosen.shape[1]] = chosen
        self.size = end
        # each neighbour links back
        rows, places = np.nonzero(chosen >= 0)
        other, node = chosen[rows, places], rows + start
        back = ~(self.links[other] == node[:, None]).any(axis=1)
        other, node = other[back], node[back]
        order = np.lexsort((-self._similar(self.vectors, other, node), other))
        other, node = other[order], node[order]
        changed, first, group = np.unique(other, return_index=True, return_inverse=True)
        rank = np.arange(len(other)) - first[group]
        near = rank < MOST_LINKS
        gathered = np.full((len(changed), 2 * MOST_LINKS), -1, dtype=np.int32)
        gathered[:, :MOST_LINKS] = self.links[changed]
        gathered[group[near], MOST_LINKS + rank[near]] = node[near]
        scores = np.full(gathered.shape, -np.inf, dtype=np.float32)
        rows, places = np.nonzero(gathered >= 0)
        scores[rows, places] = self._similar(self.vectors, changed[rows], gathered[rows, places])
        order = np.argsort(-scores, axis=1)
        gathered, scores = np.take_along_axis(gathered, order, axis=1), np.take_along_axis(scores, order, axis=1)
        full = gathered[:, MOST_LINKS] >= 0
        self.links[changed[~full]] = gathered[~full, :MOST_LINKS]
        self.links[changed[full]] = -1
        self.links[changed[full], : 2 * DEGREE] = self._spread(gathered[full], scores[full], 2 * DEGREE)

    def search(self, queries: np.ndarray, beam: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) whose similarity is at least ``threshold``, as far as the beam finds them.

        A beam as wide as the graph compares all vectors.
        """
        queries = queries.astype(np.float32)
        if beam >= self.size:
            rows, nodes = np.nonzero(queries @ self.vectors.T >= threshold)
        else:
            rows, nodes = np.divmod(self._walk(queries, beam, threshold)[2], self.size + 1)
        return rows, self.order[nodes]

    def blocks(self, count: int) -> Iterator[slice]:
        """Cuts ``count`` queries into blocks that can be searched at once."""
        step = min(JOINING, max(1, MARKS // self.size))
        return (slice(at, at + step) for at in range(0, count, step))

    def audited_beam(self, threshold: float, seed: int = 0) -> int:
        """The first beam, doubled from ``SEARCH_BEAM`` on, that finds enough of what is there.

        Each probe is a vector of the graph, turned until its cosine to the original is just above the
        threshold: such links are the hardest to find.  All probes weigh the same, however many links
        they have.  Where a beam would compare as many vectors as there are, all are compared.
        """
        rng, size = np.random.default_rng(seed), len(self.vectors)
        origin = self.vectors[rng.choice(size, min(PROBES, size), replace=False)]
        aside = rng.normal(size=origin.shape)
        aside -= np.einsum("ij,ij->i", aside, origin)[:, None] * origin
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        cosine = min(1.0, threshold + 0.05 * (1 - threshold))
        probes = cosine * origin + math.sqrt(1 - cosine**2) * aside

        def links(beam: int) -> np.ndarray:
            return np.concatenate([np.bincount(self.search(probes[block], beam, threshold)[0], minlength=len(probes[block]))
                                   for block in self.blocks(len(probes))])

        true, beam = np.maximum(1, links(size)), SEARCH_BEAM
        while np.mean(links(beam) / true) < RECALL:
            beam *= 2
            if beam * 2 * DEGREE >= size:
                return size
        return beam


def _units(embeddings: pd.Series) -> np.ndarray:
    vectors = np.array(embeddings.tolist(), dtype=np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(cosine: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        vectors = _units(rows["embedding"])
        graph = SmallWorld(vectors)
        content = pickle.dumps((rows["vec_id"].to_numpy(), vectors, graph, graph.audited_beam(cosine)))
        return pd.DataFrame({"shard": [key[0]], "graph": [content]})

    return run


def smallest_reachable(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links, and for each the smallest node that the links reach."""
    nodes, flat = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = flat[: len(left)], flat[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            return nodes, nodes[label]
        label = after


def _search(cosine: float):
    def run(key: tuple, queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        """Links between a block of vectors and a shard: their number at each end, and which vectors they join."""
        columns = ["vec_id", "n_links", "joined"]
        if queries.empty or shard.empty:
            return pd.DataFrame(columns=columns, dtype="int64")
        ids, vectors, graph, beam = pickle.loads(shard["graph"].iloc[0])
        queries = queries.sort_values("vec_id")
        own, units = queries["vec_id"].to_numpy(), _units(queries["embedding"])
        here, there = np.zeros(len(own), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
        nodes, joined = [own[:0]], [own[:0]]
        for block in graph.blocks(len(own)):
            left, right = graph.search(units[block], beam, cosine - 1e-6)  # single precision; links are verified below
            left = left + block.start
            if key[0] == key[1]:  # both ends are in this shard, and the later one finds the link
                left, right = left[right < left], right[right < left]
            exact = np.concatenate([np.einsum("ij,ij->i", units[left[at : at + PAIRS]], vectors[right[at : at + PAIRS]])
                                    for at in range(0, len(left), PAIRS)] or [np.empty(0)])
            left, right = left[exact >= cosine], right[exact >= cosine]
            here += np.bincount(left, minlength=len(own))
            there += np.bincount(right, minlength=len(ids))
            for part, found in zip((nodes, joined), smallest_reachable(own[left], ids[right])):
                part.append(found)
        node, low = smallest_reachable(np.concatenate(nodes), np.concatenate(joined))
        return pd.concat([
            pd.DataFrame({"vec_id": own, "n_links": here, "joined": own}),
            pd.DataFrame({"vec_id": ids, "n_links": there, "joined": ids}),
            pd.DataFrame({"vec_id": node, "n_links": 0, "joined": low}),
        ])[lambda rows: (rows["n_links"] > 0) | (rows["vec_id"] != rows["joined"])]

    return run


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Group vectors whose cosine is at least ``cosine``: one row per row of ``embeddings``.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id that
    links reach) and kept (whether the vector is that one).  Vectors that are null, zero, empty or
    hold null or non-finite components link with nothing, nor do vectors of different length.
    Rows that repeat a vec_id count as one vector.  A row without vec_id keeps a null component_id.
    """
    ship_package(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).dropDuplicates(["vec_id"])
    usable = stored(usable, "vectors")
    shards = max(MIN_SHARDS, -(-usable.count() // SHARD_VECTORS))
    first = F.size("embedding") * shards  # vectors of one length share a range of shards
    placed = usable.withColumn("block", first + F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    graphs = stored(
        placed.withColumnRenamed("block", "shard").repartition(shards, "shard")
        .groupBy("shard").applyInPandas(_build(cosine), "shard int, graph binary"), "graphs")

    def meeting(own: str, other: str, direction: int) -> Column:
        """Shards around the circle of shards, half of them ahead, so that every two meet once."""
        start = F.col(own) - F.pmod(F.col(own), F.lit(shards))
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(shards // 2)), lambda step: start + F.pmod(
            F.col(own) + direction * step, F.lit(shards)))).alias(other)

    def once(pairs: DataFrame) -> DataFrame:
        """Opposite shards reach each other from both sides."""
        return pairs.where((F.abs(F.col("shard") - F.col("block")) * 2 != shards) | (F.col("block") < F.col("shard")))

    queries = once(placed.select("vec_id", "embedding", "block", meeting("block", "shard", 1)))
    everywhere = once(graphs.select("shard", "graph", meeting("shard", "block", -1)))
    links = stored(
        queries.groupBy("shard", "block").cogroup(everywhere.groupBy("shard", "block"))
        .applyInPandas(_search(cosine), "vec_id long, n_links long, joined long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select(F.col("vec_id").alias("src"), F.col("joined").alias("dst")))
    return (
        rows.select("vec_id").join(counts, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
                F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"))
    )


def near_duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
