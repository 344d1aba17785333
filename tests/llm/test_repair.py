"""Conversation repair, compared with a search that keeps the whole edit string of every state."""

import hashlib
import random
from functools import lru_cache

from dugout.llm import repair
from dugout.llm.repair import cheapest_edits, repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edits string, place long"


def best_edits(turns):
    """(cost, edits) by plain recursion; turns are (initial, must go, cut off)."""

    @lru_cache(None)
    def best(at, last, inserted=0):
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []
        if inserted < 2:
            cost, edits = best(at, follows[-1], inserted + 1)
            options.append((cost + 2, "I" + edits))
        if at < len(turns):
            initial, must_go, cut_off = turns[at]
            cost, edits = best(at + 1, last)
            options.append((cost + 3, "D" + edits))
            if not must_go:
                if initial in tuple(follows):
                    cost, edits = best(at + 1, initial)
                    options.append((cost + cut_off, "K" + edits))
                cost, edits = best(at + 1, follows[-1])
                options.append((cost + 2 + cut_off, "R" + edits))
        return min(options, default=(10**6, ""))

    return best(0, "")


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(5)
    for _ in range(3000):
        turns = tuple((rng.choice("suuaa?"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(12)))
        codes = bytes("sua?".index(r) + repair.MUST_GO * d + repair.CUT_OFF * (c and not d) for r, d, c in turns)
        assert "".join(e for e, _ in repair._walk(codes)) == best_edits(turns)[1], turns


def test_a_long_conversation_stays_aligned():
    edits = cheapest_edits(bytes([1, 2] * 50_000 + [2]))
    assert len(edits) == 100_001 and edits[-1][0] == "IK" and all(e == "K" for e, _ in edits[:-1])


def test_repairs_of_made_up_conversations(spark):
    # Turns made up for this test.
    turns = {
        1: [(1, "system", "Rules."), (2, "user", "Hi?"), (3, "assistant", "Hello.")],
        2: [(5, "user", "Hi?"), (5, "user", "Hi?"), (8, "assistant", "cut off"), (9, "assistant", " \n")],
        3: [(None, "user", "A?"), (4, None, "B."), (4, None, None)],
        4: [(1, "assistant", "No question.")],
        5: [(1, "", "")],
    }
    rows = [(c, t, r, x, "e", 1) for c, ts in turns.items() for t, r, x in ts]
    random.Random(1).shuffle(rows)
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.conv_id: tuple(r)[1:] for r in summarise_repairs(repaired).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Rules.", "user:Hi?", "assistant:Hello.")),
        2: (3 - 0 - 1, 1, 1, 1, 2, 7, "KDKD", digest("user:Hi?", "assistant:cut off")),
        3: (0, 1, 0, 0, 2, 5, got[3][6], digest("user:A?", "assistant:B.")),
        4: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:No question.")),
        5: (0, 1, 0, 0, 0, 3, "D", digest()),
    }
    assert sorted(got[3][6]) == ["D", "K", "R"]
    kept = repaired.where("conv_id = 2 and edit <> 'D'").orderBy("step").collect()
    assert [(r.turn, r.role, r.text) for r in kept] == [(5, "user", "Hi?"), (8, "assistant", "cut off")]
    assert summarise_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
