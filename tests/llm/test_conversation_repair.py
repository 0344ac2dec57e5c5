"""Conversation repair against a search of all repairs.  All turns here are made up for the tests."""

import hashlib
import random
from functools import cache

from tabloom.llm import conversation_repair
from tabloom.llm.conversation_repair import Audit, precedes

NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Cost, audit and lines of the best repair, by comparing whole strings from the last row on."""
    seen, marked = set(), []
    for role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        gone = not shown or (role, text) in seen
        marked.append((role, text, gone, not gone and shown[-1] not in ".!?"))
        seen.add((role, text))

    @cache
    def best(i, before, inserts=0):
        found = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        follow = {"": ["s", "u"], "s": ["u"], "u": ["a"], "a": ["u"]}[before]

        def add(cost, edit, line, rest):
            if rest:
                found.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if inserts < 2:
            new = follow[-1]
            add(3, "I", (NAMES[new] + ":",), best(i, new, inserts + 1))
        if i < len(rows):
            role, text, gone, cut = marked[i]
            add(4, "D", (), best(i + 1, before))
            if not gone:
                if role[:1] in follow:
                    add(3 * cut, "K", (f"{role}:{text}",), best(i + 1, role[0]))
                new = follow[-1]
                add(3 + 3 * cut, "R", (f"{NAMES[new]}:{text}",), best(i + 1, new))
        return min(found, default=None)

    return best(0, "")


def test_repairs_equal_a_search(spark):
    rng = random.Random(7)
    talks = [[(rng.choice(["user", "assistant", "user", "assistant", "system", " "]),
               rng.choice(["a.", "b?", "c", "", "d!", "e ", "f. \n", " "])) for _ in range(rng.randint(1, 9))]
             for _ in range(600)]
    rows = [(i, t, *row, t) for i, talk in enumerate(talks) for t, row in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost int")
    found = {r.conv_id: r for r in conversation_repair.repair(df).collect()}
    for i, talk in enumerate(talks):
        cost, audit, lines = plain_repair(talk)
        assert (found[i].cost, found[i].audit) == (cost, audit), talk
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert conversation_repair.repair(df.limit(0)).isEmpty()


def test_faults_are_counted(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 3, "user", "Hm"), (1, 3, "user", "Hm"), (1, None, None, None),
            (1, 7, "user", "Yes?"), (None, None, "user", "No.")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    r, other = conversation_repair.repair(df).orderBy("conv_id", ascending=False).collect()
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (5, 1, 1, 1, 3)
    assert (other.gaps, other.audit, other.cost) == (0, "KI", 3)


def test_audits_sort_as_their_strings_do():
    rng = random.Random(1)
    texts = ["".join(rng.choices("DK", k=rng.randint(0, 6))) for _ in range(60)] + ["D" * 300 + c for c in "DIK"]
    audits = []
    for text in texts:
        node = Audit()
        for edit in text:
            node = Audit(edit, node)
        audits.append(node)
        assert str(node) == text
    assert all(precedes(a, b) == (s < t) for a, s in zip(audits, texts) for b, t in zip(audits, texts))


def test_a_long_conversation(spark):
    rows = [(5, i, "user", f"question {i}?") for i in range(20_000)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    r = conversation_repair.repair(df).first()
    assert r.cost == 30_000 and len(r.audit) == 20_000 and r.illegal == 19_999
