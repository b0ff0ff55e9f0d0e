"""Conversation repair against trying out every edit. All messages are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from flowsieve.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(messages):
    """Least (cost, audit) and its lines, from trying all edits with up to two insertions at each place.

    ``messages`` are (role, text, fault).
    """
    best = (99, "", [])
    gaps = [""] + ["u", "a"] + ["ua", "au"]
    choices = []
    for role, text, fault in messages:
        own = [(3, "D", [])]
        if fault not in "bd":
            extra = fault == "t"
            own += [(extra, "K", [(role, text)])] + [(2 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        choices += [gaps, own]
    for picked in itertools.product(*choices, gaps):
        cost, audit, lines = 0, "", []
        for part in picked:
            if isinstance(part, str):
                part = (2 * len(part), "I" * len(part), [({"u": "user", "a": "assistant"}[x], "") for x in part])
            cost, audit, lines = cost + part[0], audit + part[1], lines + part[2]
        if (cost, audit) < best[:2] and SOUND.fullmatch("".join(role[:1] or "?" for role, _ in lines)):
            best = (cost, audit, lines)
    return best


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        out.append("b" if not last else "d" if (role, text) in seen else "t" if last not in ".!?" else "-")
        seen.add((role, text))
    return "".join(out)


def test_weights_choose_what_trying_everything_chooses():
    draw = random.Random(3)
    for n in [0, 1, 1, 1, 1, 2, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3, 3]:
        roles = [draw.choice(["system", "user", "assistant", "tool"]) for _ in range(n)]
        found = "".join(draw.choice("bdt---") for _ in range(n))
        cost, audit, _ = every_repair([(r, "", f) for r, f in zip(roles, found)])
        letters = "".join(r[0].replace("t", "?") for r in roles)
        assert (cost, audit) == (lambda c, e: (c, "".join(e)))(*cr.decide([cr.cross(letters, found)])), (letters, found)


def test_stretches_join_to_the_same_repair():
    draw = random.Random(4)
    for _ in range(30):
        roles = "".join(draw.choice("suuaa?") for _ in range(40))
        found = "".join(draw.choice("bdt------") for _ in range(40))
        cuts = [0, *sorted(draw.sample(range(1, 40), 4)), 40]
        parts = [cr.cross(roles[a:b], found[a:b]) for a, b in itertools.pairwise(cuts)]
        assert cr.decide(parts) == cr.decide([cr.cross(roles, found)])


@pytest.mark.parametrize("stretch_bits", [1, 9])
def test_reports_and_repaired_messages(spark, monkeypatch, stretch_bits):
    monkeypatch.setattr(cr, "STRETCH_BITS", stretch_bits)
    said = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "assistant", "Yes."), (3, "assistant", "Yes."), (3, "user", "And \n"), (9, "user", "Why? \t")],
        3: [(None, "user", " "), (None, None, None)],
        4: [(1, "tool", "a.b"), (2, "user", ""), (2, "user", "x?")],
        None: [(5, "user", "No id."), (5, "user", "No id.")],
        6: [(2, "system", "Only this.")],
    }
    rows = [(conv, *m, "mine") for conv, some in said.items() for m in some]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    reports, repaired = cr.repair_conversations(table)
    reports = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    digests = dict(map(tuple, cr.conversation_digests(repaired).collect()))
    assert set(reports) == set(said)
    for conv, some in said.items():
        some = sorted((m[0] is not None, m[0] or 0, m[1] or " ", m[2] or (" " if m[2] is None else "")) for m in some)
        pairs = [m[2:] for m in some]
        found, turns = faults(pairs), [m[1] for m in some if m[0]]
        cost, audit, lines = every_repair([(*p, f) for p, f in zip(pairs, found)])
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(pairs))
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        assert reports[conv] == (gaps, found.count("b"), found.count("d"), found.count("t"), illegal, cost, audit)
        text = "\n".join(f"{role}:{text}" for role, text in lines)
        assert digests.get(conv) == (hashlib.sha256(text.encode()).hexdigest() if lines else None)


def test_no_messages(spark):
    reports, repaired = cr.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.count() == 0 and cr.conversation_digests(repaired).count() == 0
