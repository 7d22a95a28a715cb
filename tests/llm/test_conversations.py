"""Conversation repair against a plain search over all edits."""

import hashlib
import random
import re

import pytest

from millrace.llm import conversations
from millrace.llm.conversations import conversation_digests, repair_conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, code string"
DUE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def plain_repair(turns):
    """The report row and repaired lines of one conversation, given as ``(turn, role, text)``."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).digest()))
    faults, seen = [], set()
    for _, role, text in turns:
        end = re.sub(r"[ \t-\r]+\Z", "", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else None if end in ".!?" else "truncated")
        seen.add((role, text))

    # best[place]: cost, edits and lines of the rest of the conversation.
    best = {"": (0, "", []), "a": (0, "", [])}
    for i in range(len(turns), -1, -1):
        here = dict(best) if i == len(turns) else {}
        if i < len(turns):
            _, role, text = turns[i]
            extra = faults[i] == "truncated"
            for place in DUE:
                options = []
                if place in best:
                    options.append((best[place], 3, "D", []))
                if faults[i] not in ("blank", "duplicate"):
                    if role[:1] == DUE[place][0] or (place == "" and role[:1] == "s"):
                        options.append((best.get(role[0]), extra, "K", [f"{role}:{text}"]))
                    options.append((best.get(DUE[place][0]), 2 + extra, "R", [f"{DUE[place]}:{text}"]))
                found = [(c + rest[0], e + rest[1], lines + rest[2]) for rest, c, e, lines in options if rest]
                if found:
                    here[place] = min(found)
        for _ in range(3):
            for place, due in DUE.items():
                if due[0] in here:
                    c, e, lines = here[due[0]]
                    here[place] = min(here.get(place, (99999, "", [])), (c + 2, "I" + e, [f"{due}:", *lines]))
        best = here
    cost, edits, lines = best[""]
    numbers = [t[0] for t in turns if t[0] is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": edits}, lines


def made_up(chance, turns):
    """Invented chat turns, so few that roles and texts often repeat."""
    texts = ["Yes.", "No", " \t", "", "Why?", "Well then", "Ça va !", "Go on.", "I see.\n", "Stop"]
    return [(chance.choice([None, *range(12)]), chance.choice(["user", "assistant", "system", "tool", ""]),
             chance.choice(texts) + chance.choice(["", str(chance.randrange(50)) + "."])) for _ in range(turns)]


@pytest.mark.parametrize("chunk_bits", [1, 12])
def test_repairs_equal_a_plain_search(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(conversations, "CHUNK_BITS", chunk_bits)
    chance = random.Random(5)
    given = {c: made_up(chance, chance.choice([1, 2, 3, 5, 9, 40])) for c in range(120)}
    rows = [(c, *turn, "own") for c, turns in given.items() for turn in turns]
    chance.shuffle(rows)
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    report = {r.conv_id: r.asDict() for r in repair.report.collect()}
    lines = {}
    for r in repair.turns.collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        assert r.position == len(lines[r.conv_id])
    assert report.keys() == given.keys()
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair.turns).collect()}
    for conv_id, turns in given.items():
        row, repaired = plain_repair(turns)
        assert report[conv_id] == {"conv_id": conv_id, **row}
        assert lines.get(conv_id, []) == repaired
        if repaired:
            assert digests[conv_id] == hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def test_long_conversation_spans_chunks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK_BITS", 4)
    chance = random.Random(8)
    turns = [(i, chance.choice(["user", "assistant"]), f"Turn {i}" + chance.choice(["", "."])) for i in range(3000)]
    repair = repair_conversations(spark.createDataFrame([(7, *t, None) for t in turns], SCHEMA))
    row, lines = plain_repair(turns)
    assert repair.report.first().asDict() == {"conv_id": 7, **row}
    assert [f"{r.role}:{r.text}" for r in repair.turns.collect()] == lines


def test_nulls_and_empty_tables(spark):
    rows = [(None, None, None, None, None), (None, None, "user", "Hello.", None), (1, 3, "user", "Hi.", None)]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: (r.gaps, r.blank, r.cost, r.audit) for r in repair.report.collect()}
    assert found == {None: (0, 1, 5, "DKI"), 1: (0, 0, 2, "KI")}
    assert {(r.conv_id, r.edit, r.role) for r in repair.turns.collect()} == {
        (None, "K", "user"), (None, "I", "assistant"), (1, "K", "user"), (1, "I", "assistant")}
    nothing = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert nothing.report.count() == nothing.turns.count() == conversation_digests(nothing.turns).count() == 0
