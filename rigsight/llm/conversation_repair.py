"""Repair conversations whose turns are missing, empty, repeated or under the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Each turn is kept (K), given another role (R) or deleted (D), and empty turns may
be inserted (I).  The initials of the edits, in order, are the conversation's audit.

Costs are worked out from the last turn backwards, for every turn and every role that may come
before it.  Many ways can cost the same; of those, the least audit counts.  The places on cheapest ways
are ranked by the next initial, then by the next 2, 4, 8 ... initials, each time from the ranks of half that
length.  Pointers that double their reach in the same way list the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.session import ship_package, stored

KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 2, 3, 2, 1
WHITE = " \t\n\x0b\f\r"

#: Last role so far: none, system, user, assistant.  Given and inserted turns take the one role that may follow.
_FOLLOWS = np.array([2, 2, 3, 2])
#: The same after a kept turn, by its initial (s, u, a, other) and the last role; -1 where it may not follow.
_KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
_ENDS = np.array([True, False, False, True])
_FAR = 1 << 40
_INITIALS = np.array(["", "D", "I", "K", "R"])
_PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_TURN = "conv_id long, place long, edit string, role string, text string, sha256_so_far string"


def _costs(starts: np.ndarray, sizes: np.ndarray, initial: np.ndarray, gone: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """Least cost of the rest of a conversation, for each place between turns (and each end) and each last role."""
    first = starts + np.arange(len(starts))  # a conversation has one place more than turns
    costs = np.full((len(initial) + len(starts), 4), _FAR)
    longest_first = np.argsort(-sizes, kind="stable")
    for left in range(sizes.max(initial=0) + 1):
        own = longest_first[: np.searchsorted(-sizes[longest_first], -left, side="right")]
        place = first[own] + sizes[own] - left
        if left == 0:
            best = np.where(_ENDS, 0, np.full((len(own), 1), _FAR))
        else:
            turn, after = starts[own] + sizes[own] - left, costs[place + 1]
            target = _KEPT[initial[turn]]
            kept = np.where(target < 0, _FAR, np.take_along_axis(after, np.maximum(target, 0), axis=1) + KEEP)
            stays = np.minimum(kept, after[:, _FOLLOWS] + REROLE) + extra[turn, None]
            best = np.minimum(after + DELETE, np.where(gone[turn, None], _FAR, stays))
        for _ in range(3):  # no cheapest way inserts more turns than that in one place
            best = np.minimum(best, best[:, _FOLLOWS] + INSERT)
        costs[place] = best
    return costs


def cheapest_audits(sizes: np.ndarray, initial: np.ndarray, gone: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of each conversation; ``sizes`` says how many turns each has.

    Each turn has an initial (0 to 3 for s, u, a, other), whether it must go, and what it costs extra if it stays.
    """
    starts = np.cumsum(sizes) - sizes
    costs = _costs(starts, sizes, initial, gone, extra)
    places, begin = len(costs), starts + np.arange(len(starts))
    turn = np.arange(places) - np.repeat(np.arange(len(sizes)), sizes + 1)
    is_end = np.zeros(places, dtype=bool)
    is_end[begin + sizes] = True
    turn = np.where(is_end, 0, turn)  # any turn: an end has none, and is masked below
    node = np.arange(4 * places).reshape(places, 4)

    # where each edit leads from each node, in the order of their initials, if that is on a cheapest way
    if len(initial):
        kept, stays, held = _KEPT[initial[turn]], extra[turn, None], (gone[turn] | is_end)[:, None]
    else:
        kept, stays, held = np.full((places, 4), -1), np.zeros((places, 1), dtype=np.int64), is_end[:, None]
    following = 4 * np.minimum(np.arange(places) + 1, places - 1)[:, None]
    heads = np.stack([following + np.arange(4), node - np.arange(4) + _FOLLOWS,
                      following + np.maximum(kept, 0), following + _FOLLOWS], axis=-1).reshape(-1, 4)
    price = np.stack(np.broadcast_arrays(
        np.where(is_end[:, None], _FAR, DELETE), np.full((places, 4), INSERT),
        np.where(held | (kept < 0), _FAR, KEEP + stays), np.where(held, _FAR, REROLE + stays)), axis=-1).reshape(-1, 4)
    flat = costs.reshape(-1)
    cheapest = (flat[:, None] == price + flat[heads]) & (flat[:, None] < _FAR)

    def chosen(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Initial and target of each node's best edit: the least initial, then the least rank of what follows."""
        order = np.where(cheapest, np.arange(1, 5) * (rank.max(initial=0) + 1) + rank[heads], np.iinfo(np.int64).max)
        best, own = order.argmin(axis=1), np.arange(len(order))
        on_way = cheapest.any(axis=1)
        return np.where(on_way, best + 1, 0), np.where(on_way, heads[own, best], own)

    rank, reach = chosen(np.zeros(len(flat), dtype=np.int64))
    while not np.array_equal(reach, reach[reach]):
        rank = np.unique(rank * (rank.max() + 1) + rank[reach], return_inverse=True)[1]
        reach = reach[reach]
    edit, reach = chosen(rank)
    path = 4 * begin[:, None]
    while edit[path[:, -1:]].any():
        path = np.concatenate([path, reach[path]], axis=1)
        reach = reach[reach]
    return flat[4 * begin], ["".join(row) for row in _INITIALS[edit[path]]]


def _plans(turns: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
    """Faults, cost and audit of whole conversations, whose turns begin at ``starts``."""
    sizes = np.diff(starts, append=turns.num_rows)
    conversation = np.repeat(np.arange(len(starts)), sizes)
    column = {name: turns[name].to_numpy() for name in ("initial", "digest", "blank", "cut")}
    order = np.lexsort((np.arange(len(conversation)), column["digest"], conversation))
    seen = np.zeros(len(order), dtype=bool)
    seen[order[1:]] = (np.diff(conversation[order]) == 0) & (np.diff(column["digest"][order]) == 0)
    blank, duplicate = column["blank"], seen & ~column["blank"]
    truncated = column["cut"] & ~blank & ~duplicate

    inside = np.diff(conversation, prepend=-1) == 0  # has a turn before it
    initial = column["initial"].astype(np.int64)
    pair = 4 * np.roll(initial, 1) + initial
    illegal = inside & ~np.isin(pair, [4 * 0 + 1, 4 * 1 + 2, 4 * 2 + 1])
    number = turns["turn"].fill_null(0).to_numpy()
    known = turns["turn"].is_valid().to_numpy()
    gaps = np.where(inside & known & np.roll(known, 1), np.maximum(number - np.roll(number, 1) - 1, 0), 0)

    cost, audit = np.zeros(len(starts), dtype=np.int64), np.empty(len(starts), dtype=object)
    scale = np.frexp(sizes)[1]
    for own in (np.flatnonzero(scale == size) for size in np.unique(scale)):  # a long conversation shares no array with short ones
        rows = np.isin(conversation, own)
        cost[own], audit[own] = cheapest_audits(
            sizes[own], initial[rows], (blank | duplicate)[rows], np.where(truncated, LEFT_TRUNCATED, 0)[rows])
    counts = [np.add.reduceat(found.astype(np.int64), starts) for found in (gaps, blank, duplicate, truncated, illegal)]
    return pa.RecordBatch.from_arrays(
        [turns["conv_id"].combine_chunks().take(starts), *map(pa.array, counts), pa.array(cost), pa.array(audit, pa.string())],
        names=[field.split()[0] for field in _PLAN.split(", ")])


def _by_conversation(work: Callable[[pa.Table, np.ndarray], pa.RecordBatch]):
    """Hand over whole conversations from rows in order, as soon as the next conversation begins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # of the conversation that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            before = [waiting[-1].slice(waiting[-1].num_rows - 1)] if waiting else []
            ids = pa.Table.from_batches([*before, batch])["conv_id"]
            value, known = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy()
            begins = np.flatnonzero((np.diff(value) != 0) | (np.diff(known.astype(np.int8)) != 0)) + 1 - len(before)
            if len(begins):
                held = sum(part.num_rows for part in waiting)
                whole = pa.Table.from_batches([*waiting, batch.slice(0, begins[-1])])
                yield work(whole, np.concatenate([[0], held + begins[:-1]]) if held + begins[0] else begins[:-1])
                waiting = []
                batch = batch.slice(begins[-1])
            waiting.append(batch)
        if waiting:
            yield work(pa.Table.from_batches(waiting), np.array([0]))

    return run


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with what both passes sort by."""
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
    ).withColumn("digest", F.xxhash64("role", "text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost of the cheapest repair and that repair's audit.

    ``turns`` has conv_id, turn, role and text; turns go by ``turn`` (nulls first), then by role and
    content, so repeated rows are neighbours.  blank: no text.  duplicate: role and text
    occurred before.  truncated: ends without ``.``, ``!`` or ``?``.  A turn counts under the first of these.
    Blank and duplicate turns must be deleted.  illegal: neighbours whose roles may not follow each other.
    gaps: numbers missing between the turns.  A null role or one with another initial can't be kept; rows
    without conv_id form one conversation.  Only a few bytes of each turn reach the tasks, never its text.
    """
    ship_package(turns.sparkSession)
    ended = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    begins = F.col("role").startswith
    return (
        _in_order(turns).select(
            "conv_id", "turn", "role", "digest",
            F.when(begins("s"), 0).when(begins("u"), 1).when(begins("a"), 2).otherwise(3).alias("initial"),
            (ended == "").alias("blank"), (~F.right(ended, F.lit(1)).isin(".", "!", "?")).alias("cut"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").drop("role")
        .mapInArrow(_by_conversation(_plans), _PLAN)
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out audits.  Each conversation's audit comes first, then its turns; only one turn is held at a time."""
    names = [field.split()[0] for field in _TURN.split(", ")]
    schema = pa.schema([(name, pa.int64() if name in ("conv_id", "place") else pa.string()) for name in names])
    conv_id, audit, at, place, last, digest = None, "", 0, 0, 0, hashlib.sha256()
    rows: list[tuple] = []

    def put(edit: str, role: str | None, text: str) -> None:
        nonlocal place, last
        if edit == "K":
            last = "?sua".index(role[0])
        else:
            last = int(_FOLLOWS[last])
            role = ("user", "assistant")[last - 2]
        digest.update(("\n" * (place > 0) + f"{role}:{text}").encode())
        rows.append((conv_id, place, edit, role, text, digest.hexdigest()))
        place += 1

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            put("I", None, "")
            at += 1

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                conv_id, audit, at, place, last, digest = row["conv_id"], row["audit"], 0, 0, 0, hashlib.sha256()
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    put(edit, row["role"], row["text"])
            insert()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
            rows.clear()


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the repairs that ``plan_repairs`` chose for the same turns.

    One row for each turn that is left or new: conv_id, place (from 0), edit (K, R or I), role, text, and
    sha256_so_far, the digest of the conversation's lines ``role:text`` up to this turn.  A conversation whose turns all
    go has no rows.
    """
    ship_package(turns.sparkSession)
    audits = plans.select("conv_id", F.lit(0).alias("kind"), "audit")
    return (
        audits.unionByName(_in_order(turns).withColumn("kind", F.lit(1)), allowMissingColumns=True)
        .repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
        .select("conv_id", "audit", "role", "text").mapInArrow(_apply, _TURN)
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of each conversation with repaired_sha256, the digest of all its lines ``role:text`` after the repair."""
    plans = stored(plan_repairs(turns), "repairs")
    whole = repair_conversations(turns, plans).groupBy(F.col("conv_id").alias("own")).agg(
        F.max_by("sha256_so_far", "place").alias("repaired_sha256"))
    return plans.join(whole, F.col("conv_id").eqNullSafe(F.col("own")), "left").drop("own").fillna(
        {"repaired_sha256": hashlib.sha256().hexdigest()})
