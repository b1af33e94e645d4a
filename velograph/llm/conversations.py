"""Repair of conversations whose turns are lost, empty, repeated, cut short or under the wrong role.

A repaired conversation is an optional system turn and then pairs of a user and
an assistant turn. The cheapest edits that lead there are found by
iterative-deepening A*: a depth-first search that tries edits in the order of
their letters and gives up where the cost would pass a bound, repeated with the
next possible bound until a path ends well. The first such path is the answer,
so ties go to the least letters. A table remembers for each state that failed
how much its rest costs at least, so later searches leave it early.

A long conversation is searched in blocks of turns, each for every role that it
may begin and end with, and the best chain of blocks is the cheapest repair of
the whole. Inserted turns belong to the turn after them, so the blocks' letters
compare like those of the whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velograph.llm.frames import saved

BLOCK_TURNS = 500
SPACES = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# What stands last in the repaired conversation so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOTHING, ASSISTANT)
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


def following(state: int) -> int:
    """The turn due after ``state``, if it isn't a system turn."""
    return ASSISTANT if state == USER else USER


def edits(code: str | None, state: int, may_insert: bool) -> Iterator[tuple[str, int, int, int]]:
    """Possible edits in the order of their letters: letter, turns used, next state, cost.

    ``code`` is the turn at hand: its role's initial, in upper case if it is cut
    short, or x if it must go.
    """
    due = following(state)
    if code is not None:
        yield "D", 1, state, DELETE
    if may_insert:
        yield "I", 0, due, INSERT
    if code is not None and code != "x":
        extra = TRUNCATED if code.isupper() else 0
        kept = STATES.get(code.lower())
        if kept == due or (kept == SYSTEM and state == NOTHING):
            yield "K", 1, kept, extra
        yield "R", 1, due, REROLE + extra


def cheapest_edits(codes: str, start: int, ends: tuple[int, ...], last: bool) -> tuple[float, str]:
    """Cost and letters of the cheapest edits from ``start`` to one of ``ends``; infinite if none lead there.

    Turns may be inserted behind the ``last`` block's turns only.
    """
    n = len(codes)
    if n == 0 and start in ends:
        return 0, ""
    if ends == (start,) and start in (NOTHING, SYSTEM):
        return DELETE * n, "D" * n  # no other edit leads back to an opening
    rest = [0] * (n + 1)  # turns that must go or are cut short cost 2 each at least
    for i in range(n - 1, -1, -1):
        rest[i] = rest[i + 1] + (DELETE if codes[i] == "x" or codes[i].isupper() else 0)
    known: dict[tuple[int, int], float] = {}
    bound: float = DELETE * (n - 1) if ends == (SYSTEM,) else rest[0]  # a system turn can only stand alone
    while bound <= DELETE * n + 2 * INSERT:  # deleting all and adding a pair is always enough
        letters, bound = _search(codes, start, ends, last, rest, known, bound)
        if letters is not None:
            return bound, letters
    return math.inf, ""


def _search(codes: str, start: int, ends, last: bool, rest: list[int], known: dict, bound: float) -> tuple[str | None, float]:
    """The first path that costs no more than ``bound``, or None and the next bound."""
    n = len(codes)

    def opened(i: int, state: int, left: float, letter: str, cost: int) -> list:
        return [i, state, left, edits(codes[i] if i < n else None, state, i < n or last), letter, cost, math.inf]

    path = [opened(0, start, bound, "", 0)]
    while path:
        i, state, left, untried, letter, cost, least = path[-1]
        for edit, used, reached, price in untried:
            j = i + used
            needed = price + known.get((j, reached), rest[j])
            if needed > left:
                path[-1][-1] = min(path[-1][-1], needed)
            elif j == n and reached in ends:
                return "".join(step[4] for step in path) + edit, bound
            else:
                path.append(opened(j, reached, left - price, edit, price))
                break
        else:
            known[i, state] = max(least := path.pop()[-1], known.get((i, state), 0))
            if path:
                path[-1][-1] = min(path[-1][-1], cost + known[i, state])
    return None, known[0, start]


def block_edits(codes: str, first: bool, last: bool) -> list[tuple[int, int, float, str]]:
    """The cheapest edits of a block for each state before and after it: (before, after, cost, letters)."""
    found = []
    for start in (NOTHING,) if first else (NOTHING, SYSTEM, USER, ASSISTANT):
        for ends in (ENDS,) if last else ((NOTHING,), (SYSTEM,), (USER,), (ASSISTANT,)):
            if ends[0] == NOTHING != start and not last or ends == (SYSTEM,) and start > SYSTEM:
                continue  # nothing leads back there
            cost, letters = cheapest_edits(codes, start, ends, last)
            if cost < math.inf:
                found.append((start, ends[0], cost, letters))
    return found


def best_chain(blocks: list) -> tuple[int, str]:
    """Cost and letters of the cheapest chain through all blocks, each a list as from ``block_edits``."""
    ahead = [{end: 0 for end in range(4)}]
    for block in reversed(blocks):
        costs: dict[int, float] = {}
        for start, end, cost, _ in block:
            costs[start] = min(costs.get(start, math.inf), cost + ahead[-1].get(end, math.inf))
        ahead.append(costs)
    state, letters, total = NOTHING, [], ahead.pop()[NOTHING]
    for block in blocks:
        after = ahead.pop()
        _, best, state = min((cost + after.get(end, math.inf), edits, end) for start, end, cost, edits in block if start == state)
        letters.append(best)
    return int(total), "".join(letters)


def _judged(turns: DataFrame) -> DataFrame:
    """The turns in order, with the first fault of each and whether its role may not follow the one before."""
    said = turns.select(
        F.col("conv_id").cast("string").alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    in_order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.left("role", F.lit(1))
    said = said.select(
        "*", (F.row_number().over(in_order) - 1).alias("place"), F.lead("role").over(in_order).isNull().alias("is_last"),
        (~F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au")).alias("illegal"),
    )
    copies = Window.partitionBy("conv", "role", "text").orderBy("place")
    trimmed = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    said = said.withColumn("fault", fault)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    return saved(said.withColumn("code", code), "judged-turns")


def _chosen(judged: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation: conv, cost, audit."""
    option = "array<struct<before int, after int, cost double, letters string>>"

    @F.pandas_udf(option)
    def search(codes: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("before", "after", "cost", "letters"), o)) for o in block_edits(*b)] for b in zip(codes, first, last)], dtype=object)

    @F.pandas_udf("cost long, audit string")
    def chain(blocks: pd.Series) -> pd.DataFrame:
        best = [best_chain([[(o["before"], o["after"], o["cost"], o["letters"]) for o in block["options"]] for block in b]) for b in blocks]
        return pd.DataFrame(best, columns=["cost", "audit"])

    turn = F.sort_array(F.collect_list(F.struct("place", "code")))
    blocks = judged.groupBy("conv", F.floor(F.col("place") / BLOCK_TURNS).alias("block")).agg(
        F.array_join(F.transform(turn, lambda t: t["code"]), "").alias("codes"), F.max("is_last").alias("last")
    )
    found = blocks.select("conv", "block", search("codes", F.col("block") == 0, "last").alias("options"))
    ordered = F.sort_array(F.collect_list(F.struct("block", "options")))
    chains = found.groupBy("conv").agg(ordered.alias("blocks"))
    return saved(chains.select("conv", chain("blocks").alias("best")).select("conv", "best.*"), "chosen-edits")


def _edited(judged: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each turn with the letters of its edits, conversations in one piece and in order."""
    letters = F.posexplode(F.regexp_extract_all("audit", F.lit("I*[DKR]|I+$"), F.lit(0))).alias("place", "edits")
    steps = chosen.select(F.col("conv").alias("of"), letters)
    same = F.col("of").eqNullSafe(F.col("conv")) & (steps["place"] == judged["place"])
    both = steps.join(judged.select("conv", "place", "role", "text"), same, "left").select("of", steps["place"], "edits", "role", "text")
    return both.repartition("of").sortWithinPartitions("of", "place")


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, str, str]]:
    """The repaired turns (conversation, role, text) of rows as from ``_edited``."""
    state = NOTHING
    for batch in batches:
        for of, place, letters, role, text in batch.itertuples(index=False):
            if place == 0:
                state = NOTHING
            for edit in letters.replace("D", ""):
                due = following(state)
                state = STATES[role[0]] if edit == "K" else due
                yield of, role if edit == "K" else "assistant" if due == ASSISTANT else "user", "" if edit == "I" else text


def _as_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for of, turns in groupby(_repaired(batches), itemgetter(0)):
        numbered = enumerate(turns)
        while part := [(of, i, role, text) for i, (_, role, text) in islice(numbered, 1000)]:
            yield pd.DataFrame(part, columns=["conv_id", "turn", "role", "text"])


def _as_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def digest(turns) -> str:
        seen = sha256()
        for i, (_, role, text) in enumerate(turns):
            seen.update(f"{chr(10) * (i > 0)}{role}:{text}".encode("utf-8", "surrogatepass"))
        return seen.hexdigest()

    digests = ((of, digest(turns)) for of, turns in groupby(_repaired(batches), itemgetter(0)))
    while part := list(islice(digests, 1000)):
        yield pd.DataFrame(part, columns=["conv", "repaired_sha256"])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id (as text), turn (from 0), role, text. Takes what ``repair_report`` takes."""
    judged = _judged(turns)
    return _edited(judged, _chosen(judged)).mapInPandas(_as_turns, "conv_id string, turn long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Returns conv_id; gaps (turn numbers missing between the first and the last);
    blank, duplicate and truncated turns, each turn counted by its first fault;
    illegal (neighbours whose roles may not follow each other); cost and audit,
    the edits' letters in order (Delete, Insert, Keep, Rerole); and the SHA-256 of
    the repaired turns, one ``role:text`` to a line.

    A null role or text counts as one space, and a null turn comes first and is
    in no gap. Turns with the same number are ordered by role and text. Rows
    without conv_id form one conversation. Ids of ``conversations`` (conv_id)
    without any turn get zeros, no edits and the digest of an empty text. Other
    columns are ignored.
    """
    judged = _judged(turns)
    chosen = _chosen(judged)
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = judged.groupBy("conv").agg(F.coalesce(numbers, F.lit(0)).alias("gaps"), *faults, F.count_if("illegal").alias("illegal"))
    digests = _edited(judged, chosen).mapInPandas(_as_digests, "conv string, repaired_sha256 string")
    report = (conversations if conversations is not None else turns).select("conv_id").distinct()
    for part in (counts, chosen, digests):
        found = part.withColumnRenamed("conv", "of")
        report = report.join(found, F.col("conv_id").cast("string").eqNullSafe(F.col("of")), "left").drop("of")
    zeros = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
    return report.fillna(zeros | {"audit": "", "repaired_sha256": sha256().hexdigest()})
