import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from clickforge.llm import conversation_repair
from clickforge.llm.conversation_repair import repair_reports, repaired_turns


def brute_force(rows):
    """Report and lines of one conversation by a search through all edit sequences, cheapest and then ASCII-least first."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, lines = heappop(heap)
        roles = "".join(x[0][:1] or "?" for x in lines)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        state = (at, roles[-1:] if len(roles) != 1 or roles != "s" else "s1")
        if state in done or roles and not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for name in ("user", "assistant"):
            heappush(heap, (cost + 5, audit + "I", at, (*lines, (name, ""))))
            if at < len(rows) and faults[at] in ("", "truncated"):
                heappush(heap, (cost + 1 + 5 * (faults[at] == "truncated"), audit + "R", at + 1, (*lines, (name, rows[at][2]))))
        if at < len(rows):
            heappush(heap, (cost + 2, audit + "D", at + 1, lines))
            if faults[at] in ("", "truncated"):
                heappush(heap, (cost + 5 * (faults[at] == "truncated"), audit + "K", at + 1, (*lines, rows[at][1:])))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), lines


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns with all kinds of faults."""
    rng = random.Random(5)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "", None]
    texts = ["Fine.", "Well!", "Cut off", "What? \n", " \t", "", None, "Ünd so.", "Other.", "More."]
    found = {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for i in range(300)}
    found[None] = [(1, "user", "No id."), (2, "assistant", "None.")]
    return found


def test_reports_and_turns_equal_brute_force(spark, conversations):
    rows = spark.createDataFrame([(k, *r) for k, v in conversations.items() for r in v], "conv_id long, turn long, role string, text string")
    reports = repair_reports(rows.selectExpr("*", "1 AS key", "2 AS fault")).cache()
    want = {k: brute_force(v) for k, v in conversations.items()}
    assert {r.conv_id: tuple(r[1:]) for r in reports.collect()} == {k: v[0] for k, v in want.items()}
    turns = sorted(repaired_turns(rows, reports).collect(), key=lambda r: r.position)
    assert {k: [(r.role, r.text) for r in turns if r.conv_id == k] for k in want} == {k: list(v[1]) for k, v in want.items()}


def test_state_crosses_batches(spark):
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1001)], "conv_id int, turn int, role string, text string")
        found = repair_reports(rows).first()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert (found.cost, found.gaps, found.illegal, found.audit) == (2, 0, 0, "K" * 1000 + "D")
    assert repair_reports(rows.where("false")).count() == 0


def test_trace_on_disk(monkeypatch):
    import pandas as pd
    monkeypatch.setattr(conversation_repair, "HELD", 64)
    monkeypatch.setattr(conversation_repair, "TRACE_ROWS", 10)
    talk = conversation_repair._Conversation("x")
    talk.take(pd.DataFrame({"turn": range(100), "has_turn": True, "role": ["user", "assistant"] * 50, "text": "Yes.", "fault": 0}))
    assert talk.report()[5:8] == (0, 0, "K" * 100)
