"""Conversation repair against trying every edit, on made-up conversations."""

import hashlib
import random
import re
from itertools import product

import pytest

from tamperscope.llm import conversation_repair
from tamperscope.llm.conversation_repair import parse, repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit int"


def cheapest(turns):
    """Counts, cost, audit and lines of one conversation, by trying all edits."""
    faults, seen = [], set()
    for _, role, text in turns:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("b" if not solid else "d" if (role, text) in seen else "." if solid[-1] in ".!?" else "t")
        seen.add((role, text))
    gaps = ["", *"ua", "ua", "au"]
    options = []
    for (_, role, text), fault in zip(turns, faults):
        late = 5 * (fault == "t")
        options.append([(2, "D", "", "")])
        if fault not in "bd":
            options[-1] += [(late, "K", (role or " ")[0], f"{role}:{text}"), (1 + late, "R", "u", f"user:{text}"),
                            (1 + late, "R", "a", f"assistant:{text}")]
    best = None
    for edits in product(*options):
        for inserted in product(gaps, repeat=len(turns) + 1):
            roles = "".join(new + edit[2] for new, edit in zip(inserted, (*edits, (0, "", "", ""))))
            if sum(map(len, inserted)) > 3 or not re.fullmatch("(s?(ua)+)?", roles):
                continue
            cost = sum(edit[0] for edit in edits) + 5 * sum(map(len, inserted))
            audit = "".join("I" * len(new) + edit[1] for new, edit in zip(inserted, (*edits, (0, "", "", ""))))
            lines = []
            for new, edit in zip(inserted, (*edits, (0, "D", "", ""))):
                lines += [{"u": "user:", "a": "assistant:"}[x] for x in new] + ([] if edit[1] == "D" else [edit[3]])
            best = min(best or (cost, audit, lines), (cost, audit, lines))
    letters = [(role or " ")[0] for _, role, _ in turns]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])), best[0], best[1],
            hashlib.sha256("\n".join(best[2]).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    """Made up: up to three turns of any role, blank, repeated, unfinished or good."""
    draw = random.Random(5)
    found = {}
    for conv in range(120):
        turns = [(draw.choice([None, 0, 1, 2, 5]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
                  draw.choice(["Yes.", "No!\n", "and so", " \t", "Why?", "é"])) for _ in range(draw.randint(1, 3))]
        found[conv] = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    return found


@pytest.mark.parametrize("bits", [10, 0])
def test_repairs_are_the_cheapest_whole_or_in_parts(spark, conversations, bits, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PART_BITS", bits)
    rows = [(conv, *turn, 7) for conv, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    found = {row[0]: tuple(row)[1:] for row in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {conv: cheapest(turns) for conv, turns in conversations.items()}


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hi.", 1), (1, None, None, None, 1), (2, 2 ** 63 - 1, "user", "x " * 500_000 + ".", 1),
            (2, -2 ** 63, "user", "Hi.", 1)]
    found = {row.conv_id: row for row in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[None].audit == "D" and found[1].audit == "D" and found[1].turns == []
    assert found[2].audit == "KR" and len(found[2].turns[1].text) == 1_000_001 and found[2].gaps is None
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_take_time_in_proportion():
    cost, steps = parse("ua" * 100_000 + "u", "." * 200_001)
    assert cost == 2 and len(steps) == 200_001
    assert "".join(steps).count("D") == 1
