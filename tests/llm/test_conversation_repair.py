import hashlib
import random

from mediaflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def every_way(turns):
    """Cost and letters by trying all edits turn by turn, keeping the best for each role written last."""
    def with_inserted(best):
        for _ in range(4):
            for state, (cost, letters) in list(best.items()):
                after = repair.NEXT[state]
                best[after] = min(best.get(after, (99999, "")), (cost + 5, letters + "I"))
        return best

    best = with_inserted({repair.NOTHING: (0, "")})
    for initial, fault in turns:
        new = {}
        for state, (cost, letters) in best.items():
            ways = [(state, 2, "D")]
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                ways += [(repair.NEXT[state], 1 + extra, "R")]
                ways += [(repair.KEPT[state, initial], extra, "K")] if (state, initial) in repair.KEPT else []
            for after, more, letter in ways:
                new[after] = min(new.get(after, (99999, "")), (cost + more, letters + letter))
        best = with_inserted(new)
    return min(best[s] for s in repair.ENDS if s in best)


def test_cheapest_edits_as_every_way(monkeypatch):
    rng = random.Random(6)
    for length in [*range(10)] * 60:
        turns = [(rng.choice("suuaax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(length)]
        assert repair.cheapest_edits(turns) == every_way(turns)
        monkeypatch.setattr(repair, "PIECE", rng.randrange(1, 5))
        assert repair.edits_of(iter(turns)) == every_way(turns)


def test_plans_and_repaired_turns(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", " \n"),
        (2, 0, "assistant", "I start."), (2, 1, "assistant", "I go on."), (3, None, "user", "Cut of"), (3, 1, "assistant", "Why?"),
        (4, 0, None, None), (None, 0, "user", "Who am I?"), (None, 1, "assistant", "Nobody.")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    plans = repair.repair_plans(turns)
    assert {r.id: tuple(r)[1:] for r in plans.collect()} == {
        1: (2, 1, 1, 0, 1, 4, "KKKDD"), 2: (0, 0, 0, 0, 1, 1, "RK"), 3: (0, 0, 0, 1, 0, 4, "DD"), 4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = repair.repaired_turns(turns, plans)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        lines.setdefault(r.id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Be kind.", "user:Hello?", "assistant:Hi!"], 2: ["user:I start.", "assistant:I go on."],
                     None: ["user:Who am I?", "assistant:Nobody."]}
    digests = {r.id: r.sha256 for r in repair.transcript_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(t).encode()).hexdigest() for i, t in lines.items()}
    assert repair.repair_plans(turns.limit(0)).collect() == []
