import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from enrollsight.llm import phrases
from enrollsight.llm.phrases import collocations


def slow_collocations(rows, min_count, top, longest=5):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    hidden = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    by_lang = collections.defaultdict(list)
    for p, a in candidates.items():
        if p not in hidden:
            lang, words = p[0], p[1:]
            low = min((1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words)))
            k = low[1]
            by_lang[lang].append((-low[0], -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return {(lang, rank, p.decode(), -a, left, right, totals[lang], -s) for lang, found in by_lang.items()
            for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}


def made_rows(rng):
    words = [*"abcdefgh", "São", "né", "Z", "i\x1fj", "İx"]
    fixed = [[rng.choice(words) for _ in range(rng.randint(2, 7))] for _ in range(8)]
    rows = []
    for i in range(220):
        text = []
        for _ in range(rng.randrange(12)):
            text += [*(rng.choice(fixed) if rng.random() < 0.5 else rng.choices(words, k=3)), rng.choice(["", "", ".", "\n", ",", "\t", "\r\n", "?x"])]
        rows.append((i, " ".join(text), rng.choice(["en", "en", "en", "de", None, "und"])))
    return [*rows, rows[0], rows[0], (None, None, "en"), (None, "", None), (901, " \t.\n", "xx"), (902, "Very long words here " * 40_000, "long"), (903, "na " * 300, "fr")]


@pytest.mark.parametrize("group_paths, top", [(1 << 19, 2000), (5, 7)])
def test_matches_counting_everything(documents, monkeypatch, group_paths, top):
    monkeypatch.setattr(phrases, "GROUP_PATHS", group_paths)
    rows = made_rows(random.Random(top))
    df = documents(rows, 5).withColumns({"word": F.lit("x"), "n": F.lit(1), "key": F.lit(None).cast("string"), "a.b": F.lit(0)})
    found = {tuple(r) for r in collocations(df, min_count=12, top=top).collect()}
    assert found == slow_collocations(rows, 12, top)


def test_exact_beyond_64_bits(spark):
    big = spark.createDataFrame([(10 ** 13,)], "a long")
    whole = "CAST(a AS DECIMAL(17, 0))"
    assert big.selectExpr(f"(CAST(1000 AS DECIMAL(4, 0)) * {whole} * {whole}) div ({whole} * {whole})").first()[0] == 1000


def test_nothing_frequent_and_empty_table(documents):
    assert collocations(documents([(1, "a b c"), (2, None)])).count() == 0
    assert collocations(documents([(1, "a")]).filter("false")).count() == 0
