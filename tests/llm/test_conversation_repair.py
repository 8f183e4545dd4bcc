import functools
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm import conversation_repair
from riskloom.llm.conversation_repair import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
IN_ORDER = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """(cost, edits, repaired turns) by trying every edit: the least cost, then the first edits in the alphabet.

    ``turns`` holds (role, text, fault).
    """
    follows = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    renamed = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    @functools.cache
    def best(at, last, inserted):
        options = []
        if at == len(turns) and last in ("", "a"):
            options.append((0, "", ()))
        if inserted < 2:
            cost, edits, rest = best(at, renamed[last][0], inserted + 1)
            options.append((cost + 2, "I" + edits, ((renamed[last], ""), *rest)))
        if at < len(turns):
            role, text, fault = turns[at]
            cost, edits, rest = best(at + 1, last, 0)
            options.append((cost + 3, "D" + edits, rest))
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                if role[:1] in follows[last]:
                    cost, edits, rest = best(at + 1, role[:1], 0)
                    options.append((cost + more, "K" + edits, ((role, text), *rest)))
                cost, edits, rest = best(at + 1, renamed[last][0], 0)
                options.append((cost + 2 + more, "R" + edits, ((renamed[last], text), *rest)))
        return min(options) if options else (10**9, "", ())

    return best(0, "", 0)


def expected(rows):
    """The audit of one conversation's rows, in plain Python."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    seen, turns = set(), []
    for _, _, role, text in rows:
        role, text = role or "", text or ""
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, edits, repaired = cheapest(tuple(turns))
    assert IN_ORDER.fullmatch("".join(role[0] for role, _ in repaired))
    numbers = {r[1] for r in rows if r[1] is not None}
    initials = [t[0][:1] for t in turns]
    counts = [sum(t[2] == fault for t in turns) for fault in ("blank", "duplicate", "truncated")]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts,
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()), repaired


def made_up_turns(seed, conversations):
    """Chat turns made up for the test, with every fault, odd roles and nulls."""
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "日本語。", "Ends here. \n", "…"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    return [(c if c else None, draw.choice([None, *range(9)]), draw.choice(roles[:draw.choice((5, 8))]), draw.choice(texts))
            for c in range(conversations) for _ in range(draw.randint(1, 9))]


@pytest.mark.parametrize("in_memory", [conversation_repair.IN_MEMORY, 1])
def test_audits_and_repairs_equal_brute_force(spark, monkeypatch, in_memory):
    monkeypatch.setattr(conversation_repair, "IN_MEMORY", in_memory)
    rows = made_up_turns(in_memory, 150)
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("position", F.lit("mine"))
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(-7,)], "conv_id long")
    audits = {r["conv_id"]: tuple(r)[1:] for r in audit_conversations(turns, ids).collect()}
    assert audits.pop(-7) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    repaired = {}
    for r in repair_conversations(turns).orderBy("conv_id", "position").collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert len(audits) == 150
    for conv_id, found in audits.items():
        audit, kept = expected([r for r in rows if r[0] == conv_id])
        assert found == audit, conv_id
        assert repaired.get(conv_id, []) == list(kept)


def test_a_giant_conversation_and_none(spark):
    turns = spark.range(200_000).selectExpr("5L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                            "concat('Turn ', id, repeat(' and more', 20), '.') as text")
    assert repair_conversations(turns).where("edit = 'K'").count() == 200_000
    audit = audit_conversations(turns.where("turn != 777")).first()
    assert (audit["gaps"], audit["illegal"], audit["cost"]) == (1, 1, 2)
    assert audit_conversations(turns.limit(0)).count() == repair_conversations(turns.limit(0)).count() == 0


def test_turns_are_shuffled_once(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.")], SCHEMA)
    plan = audit_conversations(turns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
