"""Conversation repair against a search over all edits."""

import hashlib
import itertools
import random
import re

from kopilka.llm import turn_repair


def plain_audit(roles, must_go, cut):
    """Cheapest edits in ASCII order: every sound role pattern is tried against the turns, edit by edit."""
    best = [None]

    def go(k, done, letters, cost):
        if best[0] and cost > best[0][0]:
            return
        if k == len(roles) and re.fullmatch("(s?(ua)+)?", done):
            best[0] = min(best[0] or (cost, letters), (cost, letters))
        if letters.count("I") < 3:
            for role in "ua":
                go(k, done + role, letters + "I", cost + 5)
        if k < len(roles):
            go(k + 1, done, letters + "D", cost + 2)
            if not must_go[k]:
                extra = 5 if cut[k] else 0
                go(k + 1, done + roles[k], letters + "K", cost + extra)
                for role in "ua":
                    go(k + 1, done + role, letters + "R", cost + extra + 1)

    # twice its turns is what deleting all of them costs
    best[0] = (2 * len(roles), "D" * len(roles))
    go(0, "", "", 0)
    return best[0]


def test_edits_are_the_cheapest_and_first():
    for size in range(4):
        for kinds in itertools.product("suaxSUAX-", repeat=size):
            roles = [k.lower() for k in kinds]
            assert turn_repair.cheapest_edits("".join(kinds)) == plain_audit(roles, [k == "-" for k in kinds], [k.isupper() for k in kinds])
    rng = random.Random(5)
    for _ in range(60):
        kinds = "".join(rng.choice("suauauaxSUAX-") for _ in range(rng.randrange(4, 8)))
        assert turn_repair.cheapest_edits(kinds) == plain_audit(kinds.lower(), [k == "-" for k in kinds], [k.isupper() for k in kinds])


def test_long_conversations_keep_what_is_sound():
    assert turn_repair.cheapest_edits("s" + "ua" * 20_000) == (0, "K" * 40_001)
    assert turn_repair.cheapest_edits("") == (0, "")


def test_report_and_repaired_turns(spark):
    # made-up turns with every fault
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Hi?"), (1, 6, "user", " \t"),
            (2, None, "user", "What now?"), (2, 3, "user", "Nothing!"), (3, 1, None, None), (3, None, "assistant", None),
            (4, 1, "user", "cut off"), (4, 2, "assistant", "Yes. \n"), (5, 1, "tool", "A."), (5, 2, "assistant", "B."), (None, 1, "user", "x")]
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, position int")
    named = spark.createDataFrame([(1,), (7,), (7,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(turns, turns.select("conv_id").union(named)).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (2, 1, 1, 0, 1, 4, "KKKDD", digest("system:Be kind.", "user:Hi?", "assistant:Hello.")),
        2: (0, 0, 0, 0, 1, 1, "KR", digest("user:What now?", "assistant:Nothing!")),
        3: (0, 2, 0, 0, 1, 4, "DD", digest("")), 4: (0, 0, 0, 1, 0, 4, "DD", digest("")),
        5: (0, 0, 0, 0, 1, 1, "RK", digest("user:A.", "assistant:B.")), 7: (0, 0, 0, 0, 0, 0, "", digest(""))}
    assert turn_repair.repair_report(turns.where("false")).collect() == []
