import collections
import random
import re

from pyspark.sql import functions as F

from enrollsight.llm import quality_rules
from enrollsight.llm.quality_rules import RULES, judge_documents, order_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def made_rows():
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(n))
    few = lambda n: " ".join(rng.choice("abcd") for _ in range(n))
    rows = [(i, few(rng.randrange(60))) for i in range(40)] + [(40 + i, prose(80)) for i in range(20)]
    return [*rows, (100, None), (101, ""), (102, " \n\t\x0b"), (103, "🙂 é\u00a0x\n\n🙂 é\u00a0x\n \n"), (104, "x y\n" * 9000), (None, prose(20)), rows[41], rows[41],
            (110, " | ".join(prose(60).split())), (111, prose(60).upper()), (112, " ".join(str(i * 7919) for i in range(60)))]


def test_counts_and_verdicts(documents):
    rows = made_rows()
    df = documents(rows).withColumns({"words": F.lit("clash"), "n_words": F.lit(1)})
    found = judge_documents(df).collect()
    got = collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == collections.Counter((i, *slow_counts(t)) for i, t in rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
    assert {r.doc_id for r in found if r.kept} == {None, *range(40, 60)} | {r.doc_id for r in found if r.doc_id is not None and r.doc_id < 40 and r.kept}
    assert all(not r.kept for r in found if r.doc_id in (110, 111, 112))


def test_order_covers_all_rules_and_empty_tables(documents):
    df = documents(made_rows())
    assert sorted(order_rules(df)) == sorted(RULES)
    assert judge_documents(df.filter("false")).count() == 0


def test_a_slow_rule_moves_back(documents):
    docs = documents([(i, f"word{i} " * 400) for i in range(200)])
    slow = " + ".join(f"regexp_count(text, '(w|x)[a-z]*{k}+ ')" for k in range(12))
    rules = {"slow": f"{slow} >= 0 AND doc_id % 2 = 0", "quick": "doc_id % 2 = 1", "useless": "doc_id < 0"}
    order = quality_rules.order_rules(docs, rules)
    assert order.index("quick") < order.index("slow")
    assert quality_rules.order_rules(docs.filter("false"), rules)
