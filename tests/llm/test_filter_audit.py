import collections
import itertools
import random
import re

from pyspark.sql import functions as F

from enrollsight.llm.filter_audit import audit_orders, failed_filters

SPACES = r"[^\x20\x09-\x0D]+"


def slow_failures(rows):
    """Letters of the filters that each row fails, by the plain text of the rules."""
    key = lambda i: float("inf") if i is None else i
    out = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(SPACES, text)
        failed = {"A"} if len(words) < 50 else set()
        failed |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        failed |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        failed |= {"E"} if any(key(j) < key(i) and (t or "") == text for j, t, *_ in rows) else set()
        out.append(failed)
    return out


def slow_audit(rows, labels):
    failures = slow_failures(rows)
    removed_in = {}
    out = {}
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    for part in {r[3] or "" for r in rows}:
        own = [(r, f) for r, f in zip(rows, failures) if (r[3] or "") == part]
        shares = collections.Counter()
        for order in orders:
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                shares[name] += len(gone)
                label = lambda k: sum(labels.get(r[0], (None, None))[k] == 1 for r, _ in gone)
                out[part, order, step] = [len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own), label(0), label(1)]
        for (p, order, step), row in out.items():
            if p == part:
                removed_in[p, order, step] = (*row, shares[order[step - 1]])
    return removed_in


def test_matches_running_every_order(documents, spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["word", "other", "Capital", "ABC", "x#y", f"w{k}", f"é{k}"]) for k in range(rng.choice([3, 49, 50, 80]))) for _ in range(30)]
    rows = [(i, rng.choice(texts), "en", rng.choice(["a", "b", None, ""])) for i in range(150)]
    rows += [(900, None, "en", "a"), (901, "", "en", "c"), (None, texts[0], "en", "a"), (None, "only without ids", "en", "a"), (None, "only without ids", "en", "b"),
             rows[3], rows[3], (902, "Long text " * 40_000, "en", "b")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 160, 2)}
    table = spark.createDataFrame([(i, q == 1, t == 1) for i, (q, t) in labels.items()] + [(None, True, True)], "doc_id long, good boolean, toxic boolean")
    df = documents(rows).withColumns({"part": F.lit("clash"), "failed": F.lit("x"), "n": F.lit(None).cast("int"), "a.b": F.lit(1)})
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_orders(failed_filters(df, table, F.col("source"))).collect()}
    assert found == slow_audit(rows, labels)
    assert len(found) == 4 * 120 * 5


def test_empty_table(documents, spark):
    labels = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    assert audit_orders(failed_filters(documents([(1, "a")]).filter("false"), labels, F.col("source"))).count() == 0
