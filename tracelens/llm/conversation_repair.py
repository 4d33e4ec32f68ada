"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Roles are told by their first letter. Turns may be kept, given the role that is due
(rerole), deleted, and empty ones with the role that is due inserted. Blank turns and repeats of an
earlier turn must go. Among the cheapest edits, those whose initials come first in ASCII order are
taken, so the result is the same in every run.

The edits are found by depth-first branch and bound with an explicit stack. A prefix of edits is
given up when

* its cost and the least that the turns after it can cost exceed the best whole repair so far, or
  equal it while its initials come later (bound and incumbent);
* another prefix reached the same turn and last role at less cost, or at the same with earlier
  initials (dominance table per turn and role).

The search ends when nothing is left on the stack, which proves the best repair.

Each conversation is one row with all its turns, so it must fit into a task; there is no limit on
their number besides. Defined results: null roles and texts count as empty; an empty or unknown role
can't be kept; turns are ordered by ``turn``, nulls first, then role and text; an id without turns
gets an empty repair; rows without an id are one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""

#: The role that can follow each role ("" before the first turn), besides a system turn at the start.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_NAMES = {"u": "user", "a": "assistant"}
_SPACES = " \t\n\v\f\r"
_NEVER = float("inf")


class Edits(NamedTuple):
    """A chain of edits, from the last to the first."""

    letter: str
    count: int
    before: Edits | None


class Prefix(NamedTuple):
    """A partly repaired conversation: the next turn, the last role put out, and what it took."""

    row: int
    last: str
    cost: int
    edits: Edits


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text)."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACES)
        faults.append(BLANK if not text else DUPLICATE if turn in seen else SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return faults


def _row_edits(initial: str, fault: str, last: str) -> Iterator[tuple[str, int, str]]:
    """(edit, cost, last role after it) for each way to deal with one turn."""
    yield DELETE, DELETE_COST, last
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial == DUE[last] or (initial, last) == ("s", ""):
            yield KEEP, extra, initial
        yield REROLE, REROLE_COST + extra, DUE[last]


def suffix_bounds(initials: list[str], faults: list[str]) -> list[dict[str, float]]:
    """The least that the turns from each row on cost after each last role."""

    def with_inserts(least: dict[str, float]) -> dict[str, float]:
        for _ in range(2):  # more than two in a row never help
            least = {last: min(cost, INSERT_COST + least[DUE[last]]) for last, cost in least.items()}
        return least

    bounds = [with_inserts({last: 0 if last in _ENDS else _NEVER for last in DUE})]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        rest = bounds[-1]
        bounds.append(with_inserts({last: min(cost + rest[after] for _, cost, after in _row_edits(initial, fault, last))
                                    for last in DUE}))
    return bounds[::-1]


def _order(a: Edits, b: Edits) -> int:
    """Below 0 if ``a``'s initials come first, above 0 if ``b``'s do, 0 if one begins with the other."""
    while a.count > b.count:
        a = a.before
    while b.count > a.count:
        b = b.before
    order = 0
    while a is not b:
        if a.letter != b.letter:
            order = -1 if a.letter < b.letter else 1
        a, b = a.before, b.before
    return order


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and initials of the best repair of turns with these role initials and faults."""
    bounds = suffix_bounds(initials, faults)
    none = Edits("", 0, None)
    best_cost, best = _NEVER, none
    reached: dict[tuple[int, str], Prefix] = {}
    stack = [Prefix(0, "", 0, none)]
    while stack:
        now = stack.pop()
        bound = now.cost + bounds[now.row][now.last]
        if bound > best_cost or bound == best_cost and _order(now.edits, best) > 0:
            continue
        other = reached.get((now.row, now.last))
        if other and (other.cost < now.cost or other.cost == now.cost and _order(other.edits, now.edits) <= 0):
            continue
        reached[now.row, now.last] = now
        if now.row == len(initials) and now.last in _ENDS:
            best_cost, best = now.cost, now.edits
            continue
        ways = [(INSERT, INSERT_COST, DUE[now.last], now.row)]
        if now.row < len(initials):
            ways += [(*way, now.row + 1) for way in _row_edits(initials[now.row], faults[now.row], now.last)]
        # The most promising one is put on the stack last, and taken first.
        ways.sort(key=lambda w: (w[1] + bounds[w[3]][w[2]], w[0]), reverse=True)
        stack += [Prefix(row, last, now.cost + cost, Edits(letter, now.edits.count + 1, now.edits))
                  for letter, cost, last, row in ways]
    letters = []
    while best.before:
        letters.append(best.letter)
        best = best.before
    return best_cost, "".join(reversed(letters))


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    repaired, last, rest = [], "", iter(turns)
    for edit in edits:
        role, text = (_NAMES[DUE[last]], "") if edit == INSERT else next(rest)
        if edit == REROLE:
            role = _NAMES[DUE[last]]
        if edit != DELETE:
            repaired.append((role, text))
            last = role[0]
    return repaired


def repair(turns: list[tuple[int | None, str | None, str | None]]) -> dict:
    """Counts of faults, and the best repair, of one conversation's (turn, role, text) in order."""
    numbers = {turn for turn, _, _ in turns} - {None}
    said = [(role or "", text or "") for _, role, text in turns]
    faults, initials = faults_of(said), [role[:1] for role, _ in said]
    cost, audit = cheapest_edits(initials, faults)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "repaired": [{"role": role, "text": text} for role, text in apply_edits(said, audit)]}


_COUNTS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
_RESULT = pa.struct([*[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string()),
                     ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _repair_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array((repair([(t["turn"], t["role"], t["text"]) for t in turns.as_py()]) for turns in batch), _RESULT)


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, missing turn numbers
    (``gaps``), turns by first fault, illegal neighbours, the repair's ``cost``, the initials of its
    edits (``audit``) and the ``repaired`` turns. Conversations listed in ``ids`` (conv_id) get a row
    even if they have no turns."""
    said = turns.select("conv_id", F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text").alias("said"))
    if ids is not None:
        said = said.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    # Missing turns aren't collected.
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    repair_all = F.arrow_udf(_repair_all, ", ".join([*[f"{name} bigint" for name in _COUNTS], "audit string",
                                                     "repaired array<struct<role string, text string>>"]))
    return whole.select("conv_id", repair_all("turns").alias("found")).select("conv_id", "found.*")


def summarise_repairs(found: DataFrame) -> DataFrame:
    """The repairs with a checksum of the repaired turns, as lines of ``role:text``, in place of them."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return found.select("conv_id", *_COUNTS, "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
