import hashlib
import heapq
import re
from collections import defaultdict

import numpy as np

from rigsight.llm.conversation_repair import cheapest_audits, plan_repairs, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string, kind int"


def cheapest(turns):
    """Search all edits of (initial, must go, extra cost) in order of cost and audit, without a table of costs."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = at, roles[-1:]
        if state in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role))
        if at < len(turns):
            initial, gone, extra = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if not gone:
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, roles + role))


def test_audits_equal_a_full_search():
    rng = np.random.default_rng(7)
    sizes = np.array([0, 1, 2, 3, *rng.integers(0, 12, 600), 40])
    initial = rng.choice(4, sizes.sum(), p=[0.1, 0.45, 0.4, 0.05])
    gone, extra = rng.random(sizes.sum()) < 0.15, (rng.random(sizes.sum()) < 0.2).astype(int)
    costs, audits = cheapest_audits(sizes, initial, gone, extra)
    start = 0
    for size, cost, audit in zip(sizes, costs, audits):
        own = slice(start, start + size)
        turns = [("sua?"[i], bool(g), int(e)) for i, g, e in zip(initial[own], gone[own], extra[own])]
        assert (cost, audit) == cheapest(turns), turns
        start += size


def plain(rows):
    """The report of one conversation by plain loops."""
    rows = sorted(rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2] is not None, row[2] or ""))
    seen, turns, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    for n, (_, _, role, text) in enumerate(rows):
        solid = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        counts["illegal"] += n > 0 and (rows[n - 1][2] or "?")[:1] + (role or "?")[:1] not in ("su", "ua", "au")
        turns.append(((role or "?")[:1] or "?", fault in ("blank", "duplicate"), int(fault == "truncated")))
    cost, audit = cheapest(turns)
    left, at, last = [], 0, ""
    for edit in audit:
        role, text = (None, "") if edit == "I" else rows[at][2:]
        at += edit != "I"
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            left.append((edit, role, text))
            last = role[0]
    numbers = {row[1] for row in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts.values(), cost, audit), left


def check(spark, rows):
    table = spark.createDataFrame([(*row, "x", 9) for row in rows], SCHEMA).repartition(5)
    own = defaultdict(list)
    for row in rows:
        own[row[0]].append(row)
    want = {conv_id: plain(turns) for conv_id, turns in own.items()}
    plans = plan_repairs(table)
    assert {r[0]: tuple(r)[1:] for r in plans.collect()} == {conv_id: plan for conv_id, (plan, _) in want.items()}
    left = defaultdict(list)
    for r in sorted(repair_conversations(table, plans).collect(), key=lambda r: r.place):
        left[r.conv_id].append((r.edit, r.role, r.text))
    assert left == {conv_id: turns for conv_id, (_, turns) in want.items() if turns}
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(table).collect()}
    assert digests == {conv_id: hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in turns).encode()).hexdigest()
                       for conv_id, (_, turns) in want.items()}


def test_small_conversations(spark):
    # turns made up for this test
    check(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Are you there?"), (2, 3, "user", "Are you there?"), (2, 7, "assistant", "Yes, I"),
        (3, None, "user", None), (3, None, None, "Who am I?"), (3, 1, "", " \x0b\t"), (3, 1, "system", "No\x1c"),
        (None, 0, "assistant", "Nobody asked.\n"), (None, 5, "assistant", "Nobody asked.\n"), (None, 6, "tool", "42"),
        (4, None, "user", ""), (5, 2, "user", "word " * 200_000), (5, 3, "assistant", "Done!"), (6, 0, "assistant", "é"),
    ])


def test_long_conversation_over_several_batches(spark):
    rng = np.random.default_rng(2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        check(spark, [(9 if n % 3 else n, n, str(rng.choice(["user", "assistant", "system"])), f"Line {rng.integers(400)}{'.' * int(n % 5 > 0)}")
                      for n in range(3000)])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == repair_conversations(empty, plan_repairs(empty)).count() == 0
