"""Conversation repairs against a search of all edits, over chat turns made up for these tests."""

import hashlib
import re
from itertools import product

import numpy as np

from tracelens.llm import conversation_repair as C


def all_repairs(roles, faults):
    """(cost, edits) of every sound result that at most two inserted turns in a row can give."""
    found = []
    for places in product(range(3), repeat=len(roles) + 1):
        for edits in product("KRD", repeat=len(roles)):
            if any(f in ("blank", "duplicate") and e != "D" for e, f in zip(edits, faults)):
                continue
            audit = "".join("I" * n + e for n, e in zip(places, [*edits, ""]))
            cost, options, rest = 0, [""], iter(zip(roles, faults))
            for edit in audit:
                cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit]
                role, fault = next(rest) if edit != "I" else ("", "")
                cost += 3 * (fault == "truncated" and edit != "D")
                ends = {"D": [""], "K": [role or "?"]}.get(edit, ["u", "a"])
                options = [o + e for o in options for e in ends]
            if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                found.append((cost, audit))
    return found


def test_edits_match_a_search_of_all():
    rng = np.random.default_rng(6)
    for _ in range(150):
        n = int(rng.integers(0, 4))
        roles = rng.choice(["s", "u", "a", "u", "a", ""], n).tolist()
        faults = rng.choice(["", "", "", "truncated", "blank", "duplicate"], n).tolist()
        assert C.cheapest_edits(roles, faults) == min(all_repairs(roles, faults)), (roles, faults)


def test_long_conversations_end():
    rng = np.random.default_rng(7)
    roles = rng.choice(["u", "a", "s"], 20_000).tolist()
    faults = rng.choice(["", "truncated", "blank"], 20_000).tolist()
    cost, audit = C.cheapest_edits(roles, faults)
    assert len(audit.replace("I", "")) == 20_000 and cost == C.suffix_bounds(roles, faults)[0][""]


def test_repairs_of_odd_rows(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 4, "assistant", "Hi! \n"),
            (2, None, None, None), (2, None, "user", "Is it"), (3, 7, "assistant", "Yes."), (None, 1, "user", "Alone."),
            (4, 1, "user", "One?"), (4, 0, "tool", "x.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("found", C.F.lit(1))
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r["conv_id"]: r for r in C.repair_conversations(turns, ids).collect()}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (1, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 1, 0, 1, 1, 8, "DD"), 3: (0, 0, 0, 0, 0, 3, "IK"),
        None: (0, 0, 0, 0, 0, 3, "KI"), 4: (0, 0, 0, 0, 1, 6, "RR"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert [tuple(t) for t in found[4]["repaired"]] == [("user", "x."), ("assistant", "One?")]
    sums = {r["conv_id"]: r["repaired_sha256"] for r in C.summarise_repairs(C.repair_conversations(turns, ids)).collect()}
    assert sums[3] == hashlib.sha256(b"user:\nassistant:Yes.").hexdigest() and sums[9] == hashlib.sha256(b"").hexdigest()
    assert C.repair_conversations(turns.limit(0)).count() == 0
