"""Repairs are the cheapest there are, also across blocks, and give conversations of the right form."""

import hashlib
import random
import re

from entitykit.llm import conversation_repair as R

FORM = re.compile(r"(s?(ua)+)?")


def every_repair(turns):
    """(cost, edits, lines) of all repairs that insert at most two turns in a row."""
    def step(i, room):
        if i == len(turns):
            yield 0, "", []
        else:
            t = turns[i]
            for cost, edits, lines in step(i + 1, 2):
                yield cost + 2, "D" + edits, lines
                if not t.unwanted:
                    stay = 5 if t.broken else 0
                    yield cost + stay, "K" + edits, [(t.role, t.text), *lines]
                    for role in ("user", "assistant"):
                        yield cost + stay + 1, "R" + edits, [(role, t.text), *lines]
        if room:
            for cost, edits, lines in step(i, room - 1):
                for role in ("user", "assistant"):
                    yield cost + 5, "I" + edits, [(role, ""), *lines]

    return [r for r in step(0, 2) if FORM.fullmatch("".join(role[0] for role, _ in r[2]))]


def test_cheapest_of_all_repairs():
    rng = random.Random(7)
    for _ in range(150):
        turns = [
            R.Turn(rng.choice(["system", "user", "user", "assistant", "tool"]), str(i), rng.random() < 0.2, rng.random() < 0.3)
            for i in range(rng.randint(0, 3))
        ]
        cost, edits, lines = min(every_repair(turns))
        assert R.least_edits(turns, R.START, R.COMPLETE, last=True) == (cost, edits)
        assert list(R.replay(turns, edits, R.START)) == lines


def chats(rng):
    """Made-up chat turns with faults of every kind."""
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 5, 9, 80])):
            role = rng.choice(["system" if turn == 0 else "user", "user", "assistant", "assistant"])
            text = rng.choice(["Yes.", "No!\n", f"Turn {turn}.", f"Turn {turn}.", "breaks off", " \t", ""])
            rows.append((conv, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2]), role, text))
    return rows + [(100, None, None, None), (101, 1, "user", "Hello 😀."), (101, 1, "user", "Hello 😀.")]


COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def test_blocks_change_nothing(spark, monkeypatch):
    rows = chats(random.Random(5))
    table = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "'x' as audit")
    reports = {r.conv_id: r for r in R.repair_conversations(table).collect()}
    assert set(reports) == {r[0] for r in rows}

    def key(r):
        return r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode()

    monkeypatch.setattr(R, "BLOCK", 10**6)
    for conv, found in reports.items():
        whole = R.Repair()
        for _, number, role, text in sorted((r for r in rows if r[0] == conv), key=key):
            whole.add(number, role or "", text or "")
        assert list(found[1:]) == whole.report()
    turns = R.repaired_turns(table, R.repair_conversations(table)).orderBy("conv_id", "turn").collect()
    for conv, found in reports.items():
        own = [t for t in turns if t.conv_id == conv]
        assert FORM.fullmatch("".join(t.role[0] for t in own))
        assert [t.turn for t in own] == list(range(len(own)))
        assert hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in own).encode()).hexdigest() == found.repaired_sha256


def test_faults_are_counted(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", " "), (1, 6, "assistant", "I think that"),
        (2, None, "assistant", "Yes."), (2, None, "user", "Well?"),
    ]
    found = {r.conv_id: r for r in R.repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found[1][1:8] == (3, 1, 1, 1, 2, 8, "DDDD")
    assert found[2][1:8] == (0, 0, 0, 0, 0, 2, "RR")
    assert R.repair_conversations(spark.createDataFrame([], COLUMNS)).count() == 0
