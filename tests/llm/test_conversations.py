"""Repaired conversations against a plain search for the cheapest edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from barlake.llm import conversations


def faults(rows):
    """(role, text, fault) in order."""
    seen, out = set(), []
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])):
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen \
            else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def search(turns):
    """(cost, edits, repaired turns): the cheapest, then alphabetically first edits."""
    queue, known = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, made = heapq.heappop(queue)
        roles = "".join(r[:1] or "-" for r, _ in made)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, made
        if (at, roles[-1:]) in known or not re.fullmatch("s?(ua)*u?", roles):
            continue
        known.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, made + ((role, ""),)))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, made))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, made + ((role, text),)))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, made + ((new, text),)))


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(8)
    out = {}
    for conversation in range(400):
        length = rng.choice([1, 2, 5, 9, 20, 70])
        out[conversation] = [
            (rng.choice([None, *range(length)]), rng.choice(["user", "assistant"] * 3 + ["system", "tool", "", "unit"]),
             rng.choice(["Yes.", "No", "", " \n", "Why? ", f"Turn {k}.", f"Turn {k}!", f"Turn {k}?", f"Cut {k}"]))
            for k in range(length)]
    out[None] = [(1, "user", "Hi."), (2, "assistant", "Hello.")]
    return out


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark, cases):
    rows = [(c, t, r or None, x or None, 0, "") for c, turns in cases.items() for t, r, x in turns]
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string, number int, code string").repartition(7)
    report = {r.conv_id: r for r in conversations.repair_report(turns).collect()}
    repaired = {}
    for row in sorted(conversations.repair_conversations(turns).collect(), key=lambda r: r.place):
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    assert report.keys() == cases.keys()
    for conversation, given in cases.items():
        expected = faults(given)
        cost, audit, made = search(expected)
        row = report[conversation]
        assert (row.cost, row.audit) == (cost, audit)
        assert repaired.get(conversation, []) == list(made)
        lines = "\n".join(f"{role}:{text}" for role, text in made)
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert row[fault] == sum(f == fault for *_, f in expected)
        initials = [role[:1] for role, *_ in expected]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for t, *_ in given if t is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_a_long_conversation_is_solved_in_blocks():
    edits = list(conversations.cheapest_edits("s" + "ua" * 50_000 + "Ux"))
    assert "".join(e for e, *_ in edits) == "K" * 100_001 + "DD"


def test_no_turns(spark):
    nothing = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversations.repair_report(nothing).count() == 0
    assert conversations.repair_conversations(nothing).count() == 0
