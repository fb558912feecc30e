"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its ``SKETCH``
smallest hashes.  Inverted lists over the rarer retained values bring together
documents that may overlap, the bottom-k sketch of each union estimates how much,
and groups around a common document then confirm links on whole shingle sets.

No list or group is capped.  A long one is dealt out as pairs of blocks, so a task
holds two blocks at most and every pair of documents still meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigsight.llm.blocks import in_block_pairs
from rigsight.llm.components import connected_components
from rigsight.llm.words import shingle_set
from rigsight.session import ship_package, stored
from rigsight.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PCT = 80
SKETCH = 32
#: Values that the sketches of two linked documents share at least. At a similarity of 0.8
#: the chance of fewer is below one in 100,000.
SHARED = 14
#: Estimates from which a document belongs to another's group, and from which that other
#: document stands for it in a list. A linked pair differs by at most 0.2 in its similarity
#: to a third document, so the gap, which allows for errors of the estimate, keeps such pairs together.
NEAR, COVERED = 0.2, 0.45
LIST_BLOCK, GROUP_BLOCK = 5000, 1000
_EMPTY = np.uint32(0xFFFFFFFF)


def _sketches(shingle_words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("retained", pa.list_(pa.int64())), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                shingles = shingle_set(text.as_py(), shingle_words)
                low = shingles[:SKETCH]
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             (low >> np.uint64(1)).astype(np.int64),
                             (low >> np.uint64(32)).astype("<u4").tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)] + batch.columns[2:],
                    names=schema.names + batch.schema.names[2:])

    return run


def _union_estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of each pair of sketches, read off the bottom-k sketch of their union."""
    both = np.sort(np.concatenate([left, right], axis=1), axis=1)
    real = both != _EMPTY
    twice = np.zeros_like(real)
    twice[:, 1:] = real[:, 1:] & (both[:, 1:] == both[:, :-1])
    place = np.cumsum(real & ~twice, axis=1)
    return (twice & (place <= SKETCH)).sum(axis=1) / np.maximum(1, np.minimum(place[:, -1], SKETCH))


def _groups_from_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hub, node) for every document near the hub of one of its lists.

    In each list the node that shares most with the others becomes a hub; nodes that it
    covers leave the list, and the rest go on to the next hub.
    """
    schema = pa.schema([("hub", pa.int64()), ("node", pa.int64())])
    for batch in batches:
        column = batch["entries"]
        entries = column.flatten()
        sizes = np.asarray(column.value_lengths())
        which = np.repeat(np.arange(len(sizes)), sizes)
        nodes = np.asarray(entries.field("node"))
        signatures = np.full((len(nodes), SKETCH), _EMPTY, dtype=np.uint32)
        for row, source in enumerate(entries.field("signature").to_pylist()):
            signatures[row, : len(source) // 4] = np.frombuffer(source, dtype="<u4")
        held = (which[:, None].astype(np.uint64) << np.uint64(32)) | signatures
        _, value, holders = np.unique(held, return_inverse=True, return_counts=True)
        central = np.where(signatures == _EMPTY, 0, holders[value].reshape(signatures.shape)).sum(axis=1)
        order = np.lexsort((nodes, -central, which))
        which, nodes, signatures = which[order], nodes[order], signatures[order]
        left = np.arange(len(order))
        found: list[np.ndarray] = []
        while len(left):
            _, first, size = np.unique(which[left], return_index=True, return_counts=True)
            hubs = np.repeat(left[first], size)
            rest = np.ones(len(left), dtype=bool)
            rest[first] = False
            hubs, left = hubs[rest], left[rest]
            estimate = np.concatenate([
                _union_estimate(signatures[hubs[at : at + 50_000]], signatures[left[at : at + 50_000]])
                for at in range(0, len(left), 50_000)] or [np.empty(0)])
            near = estimate >= NEAR
            found.append(np.stack([nodes[hubs[near]], nodes[left[near]]], axis=1))
            left = left[estimate < COVERED]
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)


def _confirmed_links(shingle_words: int, similarity_pct: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Links that join the group's documents as far as whole sets allow.

        Only links between parts not yet joined are returned.  Every document that is not
        joined to the first is held against the whole group, so no link between parts is missed.
        """
        nodes = group["node"].to_numpy()
        sets = [shingle_set(text, shingle_words) for text in group["text"]]
        kept = [at for at, s in enumerate(sets) if len(s)]
        nodes, sets = nodes[kept], [sets[at] for at in kept]
        links: list[tuple[int, int]] = []
        if len(sets) > 1:
            sizes = np.array([len(s) for s in sets])
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            values, flat = np.unique(np.concatenate(sets), return_inverse=True)
            part = np.arange(len(sets))
            marked = np.zeros(len(values), dtype=bool)
            for at in range(len(sets)):
                if at and part[at] == part[0]:
                    continue
                own = flat[starts[at] : starts[at] + sizes[at]]
                marked[own] = True
                common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
                marked[own] = False
                linked = 100 * common >= similarity_pct * (sizes + sizes[at] - common)
                for other in np.unique(part[linked]):
                    if other != part[at]:
                        links.append((nodes[at], nodes[np.flatnonzero(linked & (part == other))[0]]))
                        part[part == other] = part[at]
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return run


def _needed(n: Column, similarity_pct: int) -> Column:
    """Retained values that two linked documents share at least."""
    exact = F.ceil(n * F.lit(similarity_pct) / 100)
    return F.when(n * 100 < SKETCH * similarity_pct, exact).otherwise(F.lit(SHARED))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity_pct: int = SIMILARITY_PCT, carried: str | None = None) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity_pct`` % or more.

    Returns one row for each row of ``docs``: doc_id, n_shingles, component_id (smallest
    doc_id that links reach) and kept (whether the document is that one).  Texts that
    are null or without words link with nothing.  Rows that repeat a doc_id count as one
    document with several texts.  A row without doc_id keeps a null component_id and is kept.
    Sketches are tuned for similarities from 80 % on; a lower one is refused.
    ``carried`` names a column of ``docs`` to return as it is.
    """
    if similarity_pct < 80:
        raise ValueError("sketches find links from a similarity of 80 % on")
    ship_package(docs.sparkSession)
    texts_of = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    texts = docs.select(*texts_of)
    others = docs.select(*([carried] if carried else []))
    schema = StructType.fromDDL("doc_id long, n_shingles long, set_key binary, retained array<long>, signature binary")
    sketched = stored(docs.select(*texts_of, *others.columns).mapInArrow(
        _sketches(shingle_words), StructType(schema.fields + others.schema.fields)), "sketches")
    distinct = stored(
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
            F.first("retained").alias("retained"), F.first("signature").alias("signature")),
        "distinct-sets")

    entries = distinct.select("node", "n_shingles", F.explode("retained").alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    rarest = (
        entries.join(shared, "value").groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("values"))
        .select("node", F.explode(F.slice(
            "values", F.lit(1),
            F.greatest(F.size("values") - _needed(F.col("n_shingles"), similarity_pct) + 1, F.lit(0)).cast("int"),
        )).alias("entry"))
        .select("node", "entry.value")
    )
    rarest = stored(rarest, "list-entries")
    lists = rarest.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    groups = (
        in_block_pairs(rarest.join(lists, "value"), "members", LIST_BLOCK, by="node")
        .join(distinct.select("node", "signature"), "node")
        .groupBy("value", "low", "high").agg(F.collect_list(F.struct("node", "signature")).alias("entries"))
        .select("entries").mapInArrow(_groups_from_lists, "hub long, node long").distinct()
    )
    groups = stored(groups, "near-groups")
    groups = groups.unionByName(groups.select("hub", F.col("hub").alias("node")).distinct())
    sizes = groups.groupBy("hub").agg(F.count("*").alias("members"))
    links = (
        in_block_pairs(groups.join(sizes, "hub"), "members", GROUP_BLOCK, by="node")
        .join(texts.withColumnRenamed("doc_id", "node"), "node")
        .groupBy("hub", "low", "high")
        .applyInPandas(_confirmed_links(shingle_words, similarity_pct), "src long, dst long")
    )
    components = connected_components(links)
    labels = distinct.select("set_key", "node").join(components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("label"))
    return sketched.select("doc_id", "n_shingles", "set_key", *others.columns).join(labels, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("label", "doc_id"), F.lit(True)).alias("kept"), *others.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of neighbouring words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
