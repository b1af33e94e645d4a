"""Repairs of conversations against an exhaustive search. The chat turns are made up for the tests."""

import heapq
import random
from hashlib import sha256

from velograph.llm import conversations as C


def exhaustive(codes):
    """The cheapest edits with the least letters, by trying all states in the order of cost and letters."""
    waiting, done = [(0, "", 0, C.NOTHING)], set()
    while waiting:
        cost, letters, i, state = heapq.heappop(waiting)
        if i == len(codes) and state in C.ENDS:
            return cost, letters
        if (i, state) not in done:
            done.add((i, state))
            for edit, used, reached, price in C.edits(codes[i] if i < len(codes) else None, state, True):
                heapq.heappush(waiting, (cost + price, letters + edit, i + used, reached))


def test_search_equals_exhaustive_search():
    draw = random.Random(2)
    for _ in range(800):
        codes = "".join(draw.choices("uasxoUASO", weights=[8, 8, 2, 3, 1, 1, 1, 1, 1], k=draw.randint(0, 12)))
        assert C.cheapest_edits(codes, C.NOTHING, C.ENDS, True) == exhaustive(codes)
        blocks = [codes[i : i + 4] for i in range(0, len(codes), 4)]
        if blocks:
            options = [C.block_edits(b, i == 0, i == len(blocks) - 1) for i, b in enumerate(blocks)]
            assert C.best_chain(options) == exhaustive(codes)


def digest(*turns):
    return sha256("\n".join(turns).encode()).hexdigest()


def test_report_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two."),
        (3, 5, "user", "cut sh"), (3, None, None, None), (None, 1, "assistant", "Alone."),
    ]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,), (4,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in C.repair_report(table, ids).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hi!")),
        2: (2, 0, 1, 0, 2, 3, "KDR", digest("user:One.", "assistant:Two.")),
        3: (0, 1, 0, 1, 1, 4, "DD", digest()),
        None: (0, 0, 0, 0, 0, 2, "D", digest()),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
    }
    repaired = C.repaired_turns(table).where("conv_id = '2'").orderBy("turn").collect()
    assert [(r["turn"], r["role"], r["text"]) for r in repaired] == [(0, "user", "One."), (1, "assistant", "Two.")]


def test_a_conversation_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(C, "BLOCK_TURNS", 7)
    draw = random.Random(5)
    roles = draw.choices(["user", "assistant", "system", "tool"], weights=[5, 5, 1, 1], k=60)
    table = spark.createDataFrame([(1, i, r, f"Turn {i}.") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    [found] = C.repair_report(table).collect()
    assert (found["cost"], found["audit"]) == exhaustive("".join(r[0] if r != "tool" else "o" for r in roles))
    repaired = "".join(r["role"][0] for r in C.repaired_turns(table).orderBy("turn").collect())
    assert repaired.removeprefix("s") == "ua" * (len(repaired) // 2)


def test_no_conversations(spark):
    assert C.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
