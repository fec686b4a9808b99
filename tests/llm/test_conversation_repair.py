"""Cheapest repairs against a search over all edits, on made-up chat turns."""

import hashlib
import heapq
import random
import re

import pytest

from marquee.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, part string, edit string"
VALID = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        solid = (text or "").rstrip(" \t\n\x0b\f\r")
        found.append(1 if not solid else 2 if (role, text) in seen else 0 if solid[-1] in ".!?" else 3)
        seen.add((role, text))
    return found


def search(rows, found):
    """The cheapest edits, least letters first: a search over (cost, audit) with the roles so far."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(rows) and VALID.fullmatch(roles):
            return cost, audit, out
        state = (i, roles[-1:] if roles else "", roles == "s")
        if state in done:
            continue
        done.add(state)
        steps = [(3, "I", i, r, (r, "")) for r in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            cut = 3 * (found[i] == 3)
            steps.append((4, "D", i + 1, "", None))
            if found[i] in (0, 3):
                steps += [(3 + cut, "R", i + 1, r, (r, text)) for r in ("user", "assistant")]
                steps += [(cut, "K", i + 1, role, (role, text))] if role else []
        for extra, letter, j, role, turn in steps:
            after = roles + role[:1]
            if re.fullmatch(r"s?(ua)*u?", after):
                heapq.heappush(queue, (cost + extra, audit + letter, j, after, (*out, turn) if turn else out))
    raise AssertionError


def brute(rows):
    by_id = {}
    for conv_id, *row in rows:
        by_id.setdefault(conv_id, []).append(tuple(row))
    for conv_id, turns in by_id.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        found = faults(turns)
        cost, audit, out = search(turns, found)
        numbers = {t[0] for t in turns} - {None}
        pairs = zip(turns, turns[1:], strict=False)
        yield (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(found.count(f) for f in (1, 2, 3)),
               sum((a[1] or "")[:1] + (b[1] or "")[:1] not in ("su", "ua", "au") for a, b in pairs), cost, audit,
               hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def made_up(rng, conversations, longest):
    roles, texts = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", None, ""], ["Yes.", "No!", "And", " ", "", None, "Why? ", "ok.\n"]
    return [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"t{rng.random()}.")
            for c in [None, *range(conversations)] for _ in range(rng.randrange(1, longest))]


@pytest.mark.parametrize("in_part", [100_000, 7])
def test_repairs_match_a_full_search(spark, monkeypatch, in_part):
    """With seven turns to a part, most conversations reach over several parts."""
    monkeypatch.setattr(cr, "TURNS_IN_PART", in_part)
    rng = random.Random(in_part)
    rows = made_up(rng, 60 if in_part > 7 else 12, 25)
    df = spark.createDataFrame([(*r, "p", "e") for r in rows], SCHEMA).coalesce(1)
    assert sorted(map(tuple, cr.repair_report(df).collect()), key=repr) == sorted(brute(rows), key=repr)


def test_repaired_turns_alternate(spark):
    rows = made_up(random.Random(9), 20, 12)
    df = spark.createDataFrame([(*r, "p", "e") for r in rows], SCHEMA)
    by_id = {}
    for row in sorted(cr.repaired_turns(df).collect(), key=lambda r: (r.part, r.step)):
        by_id[row.conv_id] = by_id.get(row.conv_id, "") + row.role[0]
    assert all(VALID.fullmatch(roles) for roles in by_id.values())


def test_an_empty_table_has_no_repairs(spark):
    assert cr.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
