import hashlib
import itertools
import random

from pricelab.llm import conversations

WHITE = " \t\n\x0b\x0c\r"


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(WHITE)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else
                 "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def plain_repair(turns):
    """Cheapest (cost, letters, lines) by full dynamic programming over all edits."""
    best = {(0, ""): (0, "", ())}
    order = [(0, "")]
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    while order:  # relax until nothing improves
        i, state = order.pop()
        cost, letters, lines = best[i, state]
        made = follows[state][-1]
        ways = [((i, made), (cost + 3, letters + "I", (*lines, names[made] + ":")))]
        if i < len(turns):
            role, text, fault = turns[i]
            ways.append(((i + 1, state), (cost + 4, letters + "D", lines)))
            if fault in (None, "truncated"):
                cut = 3 * (fault == "truncated")
                ways.append(((i + 1, made), (cost + cut + 3, letters + "R", (*lines, f"{names[made]}:{text}"))))
                if role and role[0] in follows[state]:
                    ways.append(((i + 1, role[0]), (cost + cut, letters + "K", (*lines, f"{role}:{text}"))))
        for node, value in ways:
            if node not in best or value[:2] < best[node][:2]:
                best[node] = value
                order.append(node)
    return min(best[len(turns), end] for end in ("", "a") if (len(turns), end) in best)


def random_turns(rng, most):
    # Made-up turns: roles out of order, some empty, repeated or cut off.
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             rng.choice(["Yes.", "No", "Why?", "", " ", f"Word {rng.random()}!", f"Cut {rng.random()}"]))
            for _ in range(rng.randrange(most))]


def test_repairs_equal_full_search():
    rng = random.Random(13)
    for trial in range(1500):
        turns = faults_of(random_turns(rng, 12))
        segment = rng.choice([1, 2, 5, 256])
        parts = list(conversations.repair(iter(turns), segment))
        steps = [s for _, part in parts for s in part]
        got = (sum(cost for cost, _ in parts), "".join(s[0] for s in steps),
               tuple(f"{role}:{text}" for _, role, text in steps if role is not None))
        assert got == plain_repair(turns), (trial, segment, turns)


def test_long_conversations_take_few_steps():
    turns = [("user", f"Question {i}?", None) for i in range(20_000)]
    letters = "".join(s[0] for _, part in conversations.repair(iter(turns)) for s in part)
    assert letters == "KR" * 10_000


def test_reports_of_a_table(spark):
    rng = random.Random(5)
    rows = [(None, None, None, None, 1.5), (7, 3, "user", "Hi", 0.0), (7, 3, "user", "Hi", 0.0), (7, 9, "user", None, 0.0)]
    rows += [(100 + c, t, role, text, 0.0) for c in range(60) for t, (role, text) in enumerate(random_turns(rng, 9))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault double")
    got = {r.conv_id: r for r in conversations.repair_report(table).collect()}
    assert set(got) == {r[0] for r in rows}
    assert got[7].gaps == 5 and got[7].blank == got[7].duplicate == got[7].truncated == 1 and got[7].illegal == 2
    for conv, own in itertools.groupby(rows[4:], key=lambda r: r[0]):
        turns = faults_of([(r[2], r[3]) for r in own])
        cost, letters, lines = plain_repair(turns)
        row = got[conv]
        assert (row.cost, row.audit) == (cost, letters)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        for fault in conversations.FAULTS:
            assert row[fault] == sum(t[2] == fault for t in turns)
    steps = conversations.repaired_turns(table).orderBy("conv_id", "step").collect()
    assert "".join(s.edit for s in steps if s.conv_id == 7) == got[7].audit


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(table).count() == 0
