import collections
import random

import pytest
from pyspark.sql import functions as F

from enrollsight.llm.mixing import leaf_budgets, mix_documents, seeded_order


@pytest.fixture()
def tree(spark):
    return {"lang": F.col("lang"), "source": F.col("source")}


def slow_shares(capacity, weight, budget):
    """Hand the budget out in rounds until nobody can take more."""
    share = dict.fromkeys(capacity, 0.0)
    while budget > 1e-9 and (open_ := [k for k in share if share[k] < capacity[k] - 1e-9]):
        total, given = sum(weight[k] for k in open_), 0.0
        for k in open_:
            more = min(capacity[k] - share[k], budget * weight[k] / total)
            share[k] += more
            given += more
        budget -= given
    return share


@pytest.mark.parametrize("budget", [50, 400, 1500, 10_000])
def test_budgets_go_to_siblings_first(spark, budget):
    rng = random.Random(budget)
    tokens = {(a, b): rng.choice([1, 5, 40, 300]) for a in ("x", "y", None) for b in ("p", "q", "r", None)}
    weights = {("x",): 5, ("y",): 1, ("x", "p"): 10, ("y", "q"): 0.5}
    leaves = spark.createDataFrame([(a, b, t) for (a, b), t in tokens.items()], "level0 string, level1 string, tokens long")
    found = {(r.level0, r.level1): r.budget for r in leaf_budgets(leaves, 2, budget, 2, weights, 0.7).collect()}
    supply = collections.Counter()
    for (a, _), t in tokens.items():
        supply[a] += t
    top = slow_shares({a: 2 * t for a, t in supply.items()}, {a: weights.get((a,), t ** 0.7) for a, t in supply.items()}, budget)
    for a in supply:
        own = {k: t for k, t in tokens.items() if k[0] == a}
        shares = slow_shares({k: 2 * t for k, t in own.items()}, {k: weights.get(k, t ** 0.7) for k, t in own.items()}, top[a])
        assert all(found[k] == pytest.approx(shares[k], rel=1e-6, abs=1e-6) for k in own)


def test_passes_and_prefixes(documents, tree):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice(["en", "en", "en", None]), rng.choice("abc")) for i in range(400)]
    rows += [(1000, None, "de", "a"), (1001, "", "de", "a"), (None, "x " * 9, "fr", "a"), (None, "x " * 9, "fr", "a"), (1002, "y " * 90_000, "es", "b")]
    df = documents(rows).withColumns({"level0": F.lit("x"), "epoch": F.lit("y")})
    found = mix_documents(df, tree, budget_share=0.8, max_epochs=2)
    assert found.columns == [*df.columns, "mix"]
    got = found.collect()
    total = sum(len((t or "").split()) for _, t, *_ in rows)
    assert sum(r.mix.n_tokens for r in got) <= 0.8 * total + 1e-6
    times = collections.Counter((r.doc_id, r.mix.epoch) for r in got)
    assert all(n == 1 for (i, _), n in times.items() if i is not None) and {e for _, e in times} <= {0, 1}
    assert sorted(map(str, mix_documents(df.repartition(7), tree, budget_share=0.8).collect())) == sorted(map(str, got))
    assert sorted(r.doc_id or -1 for r in mix_documents(df, tree, 1.0, 1).collect() if r.text) == sorted(i or -1 for i, t, *_ in rows if t)
    assert mix_documents(df.filter("false"), tree).count() == 0


def test_each_leaf_takes_a_prefix_of_its_seeded_order(documents, spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(1, 30), "en", rng.choice("ab")) for i in range(300)]
    df = documents(rows).withColumns({"mix": F.lit("own"), "a.b": F.lit(1)})
    weights, share = {("a",): 1, ("b",): 3}, 0.7
    found = mix_documents(df, {"source": F.col("source")}, share, 2, weights, into="chosen")
    assert found.columns == [*df.columns, "chosen"] and {r.mix for r in found.collect()} == {"own"}
    total = {s: sum(t.count("w") for _, t, _, x in rows if x == s) for s in "ab"}
    budget = slow_shares({s: 2 * n for s, n in total.items()}, {s: weights[s,] for s in total}, share * sum(total.values()))
    wanted = set()
    for s, left in budget.items():
        for epoch in range(2):
            order = {r.doc_id: r.o for r in df.filter(F.col("source") == s).select("doc_id", seeded_order(0, F.lit(epoch), F.xxhash64("text")).alias("o")).collect()}
            for i, text, *_ in sorted((r for r in rows if r[3] == s), key=lambda r: order[r[0]]):
                if (left := left - text.count("w")) < -1e-6:
                    break
                wanted.add((i, epoch))
    assert {(r.doc_id, r.chosen.epoch) for r in found.collect()} == wanted
    with pytest.raises(ValueError, match="mix"):
        mix_documents(df, {"source": F.col("source")})
