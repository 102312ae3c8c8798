import hashlib
import random
import re
from functools import cache

import pytest

from tunekeep.llm.conversation_repair import repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, chunk string"
WORDS = re.compile(r"[^\x20\x09-\x0D]")


def plain_repair(turns):
    """The report of one conversation by trying all edits."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    faults, seen = [], set()
    for _, _, role, text in turns:
        shown = WORDS.findall(text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen
                      else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def cheapest(at, made):
        """Least cost and edits from a turn on, where ``made`` ends the initials so far (``^`` for none)."""
        ways = [(0, "", ())] if at == len(turns) and made in "^a" else []
        if made in "^su" or made == "a":
            role = "assistant" if made == "u" else "user"
            # More than two turns in a row are never inserted.
            if at < len(turns):
                fault = faults[at]
                cost, edits, out = cheapest(at + 1, made)
                ways.append((cost + 4, "D" + edits, out))
                if fault not in ("blank", "duplicate"):
                    extra = 3 * (fault == "truncated")
                    cost, edits, out = cheapest(at + 1, role[0])
                    ways.append((cost + 3 + extra, "R" + edits, (f"{role}:{turns[at][3]}", *out)))
                    own = turns[at][2]
                    if own[:1] == role[0] or (own[:1] == "s" and made == "^"):
                        cost, edits, out = cheapest(at + 1, own[0])
                        ways.append((cost + extra, "K" + edits, (f"{own}:{turns[at][3]}", *out)))
            ways += inserted(at, made, 2)
        return min(ways)

    def inserted(at, made, most):
        """Insert one or two turns, then go on with the next given turn or end."""
        if not most:
            return []
        role = "assistant" if made == "u" else "user"
        ways = [(c + 3, "I" + e, (f"{role}:", *o)) for c, e, o in inserted(at, role[0], most - 1)]
        if at == len(turns):
            return ways + ([(3, "I", (f"{role}:",))] if role == "assistant" else [])
        for cost, edits, out in without_insertion(at, role[0]):
            ways.append((cost + 3, "I" + edits, (f"{role}:", *out)))
        return ways

    def without_insertion(at, made):
        role, fault, own = "assistant" if made == "u" else "user", faults[at], turns[at][2]
        cost, edits, out = cheapest(at + 1, made)
        ways = [(cost + 4, "D" + edits, out)]
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            cost, edits, out = cheapest(at + 1, role[0])
            ways.append((cost + 3 + extra, "R" + edits, (f"{role}:{turns[at][3]}", *out)))
            if own[:1] == role[0]:
                ways.append((cost + extra, "K" + edits, (f"{own}:{turns[at][3]}", *out)))
        return ways

    cost, audit, out = cheapest(0, "^")
    numbers = [t for known, t, _, _ in turns if known]
    initials = [r[:1] for _, _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up_turns(draw, count):
    """Turns with repeated numbers, roles out of order, blank, cut short and repeated texts."""
    return [(draw.choice([None, k, k, k, k // 2, k + 3]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
             draw.choice(["Yes.", "No", f"{k} is it? \n", f"{k} and", f"So {k}!", " \t", "", None])) for k in range(count)]


@pytest.mark.parametrize("partitions", ["8", "40"])
def test_repairs_equal_trying_all_edits(spark, partitions):
    """With 40 partitions, many conversations are cut; the long one is in both cases."""
    draw = random.Random(11)
    talks = {k: made_up_turns(draw, draw.randrange(1, 9)) for k in range(150)} | {None: made_up_turns(draw, 5), 500: made_up_turns(draw, 400)}
    rows = [(k, *turn, "x") for k, turns in talks.items() for turn in turns]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.conv_id: tuple(r)[1:] for r in repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {k: plain_repair(turns) for k, turns in talks.items()}


def test_no_conversations(spark):
    assert repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0
