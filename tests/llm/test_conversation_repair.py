import hashlib
import random
import re
from collections import defaultdict

from demandcast.llm.conversation_repair import Row, edit_cost, repair_report, repair_rows, repair_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, later string"
SHAPE = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Cost and edits of the best repair, from a table of all ways to each row and shape (roles so far end as ``key``)."""
    ways = {"": (0, "", "")}
    grow = lambda roles, r: (roles + r)[-2:] if len(roles) > 1 else roles + r

    def legal(roles):  # can still become, or is, a good conversation
        return re.fullmatch("s?(ua)*u?", roles)

    def offer(to, cost, edits, roles):
        if legal(roles) and ((key := roles[-1:]) not in to or to[key] > (cost, edits, roles)):
            to[key] = (cost, edits, roles)

    def inserts(ways):
        for _ in range(3):
            for cost, edits, roles in list(ways.values()):
                for r in "ua":
                    offer(ways, cost + 5, edits + "I", roles + r)
        return ways

    for row in rows:
        after = {}
        for cost, edits, roles in inserts(ways).values():
            offer(after, cost + 2, edits + "D", roles)
            if row.fault in (None, "truncated"):
                more = 5 if row.fault else 0
                if row.role[:1] and row.role[:1] in "sua":
                    offer(after, cost + more, edits + "K", roles + row.role[0])
                for r in "ua":
                    offer(after, cost + more + 1, edits + "R", roles + r)
        ways = after
    return min((cost, edits) for cost, edits, roles in inserts(ways).values() if SHAPE.fullmatch(roles))


def made_up_rows(rng, n):
    roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "tool", ""], ["x"], ["system", "user"]])
    faults = rng.choice([[None], [None, None, "truncated"], [None, "blank", "duplicate", "truncated"]])
    return [Row(rng.choice(roles), f"t{i}", rng.choice(faults)) for i in range(n)]


def test_edits_are_the_cheapest_also_across_borders():
    rng = random.Random(5)
    for _ in range(1500):
        rows = made_up_rows(rng, rng.randrange(12))
        for at_once in (2, 5, 64):
            found = list(repair_rows(iter(rows), at_once))
            edits = "".join(s.edits for s in found)
            assert (sum(map(edit_cost, found)), edits) == cheapest(rows), (rows, at_once)
            roles = "".join(role[0] for s in found for edit, role, _ in s.turns() if edit != "D")
            assert SHAPE.fullmatch(roles)


def test_long_conversation_is_given_out_as_it_comes():
    rng = random.Random(6)
    read = 0

    def rows():
        nonlocal read
        for _ in range(5000):
            read += 1
            yield Row(rng.choice(["user", "assistant"]), "t", rng.choice([None, None, None, "truncated"]))

    given = 0
    for stretch in repair_rows(rows()):
        given += len(stretch.rows)
        assert read - given < 500
    assert given == 5000


def test_report_and_turns_of_odd_rows(make):
    # made-up turns, some of them damaged on purpose
    rows = [(1, 0, "user", "Hi."), (1, 2, "assistant", "Yes!"), (1, 3, "user", " \n"), (1, 5, "user", "So?"),
            (2, None, "system", "Be kind."), (2, 1, "user", "A."), (2, 1, "user", "A."), (2, 4, "assistant", "cut off"),
            (3, None, None, None), (None, 1, "user", "Hm."), (4, 0, "user", "x" * 200_000 + "."), (4, 9, "assistant", "A."),
            (4, 10, "user", "A."), (4, 11, "assistant", "A.")]
    table = make([(*r, "x") for r in rows], TURNS)
    digest = lambda lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table).collect()}
    assert found == {
        1: (2, 1, 0, 0, 1, 4, "KKDD", digest(["user:Hi.", "assistant:Yes!"])),
        2: (2, 0, 1, 1, 1, 6, "RRDD", digest(["user:Be kind.", "assistant:A."])),
        3: (0, 1, 0, 0, 0, 2, "D", digest([])),
        None: (0, 0, 0, 0, 0, 2, "D", digest([])),
        4: (8, 0, 1, 0, 0, 4, "KKDD", digest(["user:" + "x" * 200_000 + ".", "assistant:A."])),
    }
    own = defaultdict(list)
    for r in sorted(repair_turns(table).collect(), key=lambda r: (r.conv_id or 0, r.place)):
        own[r.conv_id].append((r.edit, r.role, r.text))
    for key, edited in own.items():
        assert "".join(e for e, _, _ in edited) == found[key][6]
        assert digest([f"{role}:{text}" for e, role, text in edited if e != "D"]) == found[key][7]
    assert repair_report(make([], TURNS)).count() == 0
