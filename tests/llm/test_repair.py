"""Cheapest repairs against a search over all edits, on small made-up conversations."""

import hashlib
import heapq
import itertools
import re

from skylark.llm import queries, repair

GRAMMAR = re.compile(r"(s?(ua)+)?")


def search(turns):
    """The cheapest and then alphabetically first edits: (cost, audit, repaired turns), by trying out all of them.

    ``turns``: role, text, fault.
    """
    heap, most = [(0, "", 0, ())], 3 * len(turns) + 1
    while heap:
        cost, audit, at, made = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in made)
        if at == len(turns) and GRAMMAR.fullmatch(initials):
            return cost, audit, list(made)
        if cost > most or not any(GRAMMAR.fullmatch(initials + end) for end in ("", "ua", "a")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*made, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, made))
            if fault in (None, "truncated"):
                more = fault is not None
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, (*made, (new, text))))
    raise AssertionError("the empty conversation is always allowed")


def letters(signature):
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    return [(roles[c.lower()], "t", "blank" if c == "x" else "truncated" if c.isupper() else None) for c in signature]


def test_every_short_signature_gets_the_first_of_its_cheapest_audits():
    every = ["".join(s) for n in range(4) for s in itertools.product("suaoSUAOx", repeat=n)]
    every += ["uauaxsu", "saoUau", "aauu", "ssuaua", "uuuuu", "aaaaa"]
    every.sort(key=lambda s: s[::-1])
    for signature, found in zip(every, repair.solve(iter(every))):
        assert found == search(letters(signature))[:2], signature


def plain(rows):
    """The expected report of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        rest = text.strip(" \t\n\v\f\r")
        fault = "blank" if not rest else "duplicate" if (role, text) in seen else None if rest[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    known = {t for t, _, _ in rows if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    faults = [f for _, _, f in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, made = search(turns)
    text = "\n".join(f"{role}:{text}" for role, text in made)
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


# Made-up chat turns with all kinds of faults.
CONVERSATIONS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi!"), (1, "user", "Hi!"), (1, "user", "Hi!"), (5, "assistant", "Hello")],
    3: [(None, "assistant", "Lost."), (0, None, "Who?"), (1, "user", None), (2, "tool", "42")],
    4: [(3, "assistant", " \n"), (3, "assistant", "")],
    5: [(0, "", "No role."), (0, "user", "Same turn. \t"), (0, "system", "Late?")],
    6: [(None, "user", "é!\x85"), (None, "assistant", "x" * 5000 + ".")],
    None: [(0, "user", "No id."), (1, "assistant", "None.")],
}


def test_reports_match_a_plain_version(spark):
    rows = [(c, *r, "extra") for c, turns in CONVERSATIONS.items() for r in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r["conv_id"]: tuple(r)[1:] for r in queries.conversation_repairs(turns).collect()}
    assert got == {c: plain(r) for c, r in CONVERSATIONS.items()}
    assert queries.conversation_repairs(turns.limit(0)).collect() == []


def test_edits_show_what_was_done(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hello."), (1, 1, "user", " ")], "conv_id long, turn long, role string, text string")
    edits = repair.repair(turns, repair.plan_repairs(turns))
    assert [tuple(r) for r in edits.collect()] == [
        (1, 1, "insert", "user", ""), (1, 2, "keep", "assistant", "Hello."), (1, 3, "delete", "user", " ")]
