import random

import pytest
from pyspark.sql import functions as F

from enrollsight.llm.substring_dedup import block_entries, remove_repeated_passages


def slow(rows, window):
    """Kept words of each row, by listing every window of every document."""
    key = lambda i: float("inf") if i is None else i
    first = {}
    texts = [(key(i), (t or "").split()) for i, t in rows]
    for i, words in texts:
        for p in range(len(words) - window + 1):
            w = tuple(words[p:p + window])
            first[w] = min(i, first.get(w, i))
    out = []
    for (i, words), (doc_id, _) in zip(texts, rows):
        gone = {p + k for p in range(len(words) - window + 1) if first[tuple(words[p:p + window])] < i for k in range(window)}
        out.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def made_rows(rng):
    word = lambda n=40: rng.choice("abcdefghijklmnopqrstuvwxyzäöüéñ") * rng.randint(1, 2) + str(rng.randrange(n))
    passages = [[word() for _ in range(rng.choice([12, 13, 14, 20, 55]))] for _ in range(12)]
    rows = []
    for i in rng.sample(range(500), 120):
        text = [word() for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            text += rng.choice(passages) + [word() for _ in range(rng.randrange(9))]
        rows.append((i, " ".join(text)))
    return [*rows, rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1]), (None, rows[3][1]), (501, None), (502, ""), (503, " \n\t "),
            (504, "a b " * 30), (505, "a b " * 40), (506, "word " * 50_000)]


@pytest.mark.parametrize("window", [13, 6])
def test_matches_brute_force(documents, window):
    rows = made_rows(random.Random(window))
    found = remove_repeated_passages(documents(rows, 5).withColumns({"id": F.lit("x"), "keys": F.lit(1)}), window)
    order = lambda r: tuple((x is None, x or 0) if not isinstance(x, str) else (False, x) for x in r)
    assert sorted(map(tuple, found.drop("carried").collect()), key=order) == sorted(slow(rows, window), key=order)


def test_carries_columns_and_takes_empty_tables(documents):
    df = documents([(1, "x " * 20, None, "s"), (2, "x " * 20, "de", None)])
    found = remove_repeated_passages(df, carried=("lang", "source"))
    assert {(r.doc_id, r.n_removed, r.carried.lang, r.carried.source) for r in found.collect()} == {(1, 0, None, "s"), (2, 20, "de", None)}
    assert remove_repeated_passages(df.filter("false")).count() == 0


def test_a_passage_in_every_document_fills_no_group(spark):
    passage = " ".join(f"common{k}" for k in range(60))
    largest = []
    for n in (400, 1600):
        rows = spark.createDataFrame([(i, f"own{i} {passage} end{i}".encode()) for i in range(n)], "id long, text binary").repartition(4)
        entries = block_entries(rows, 7, 8)
        assert entries.filter("group < 0").select("group").distinct().count() <= 4
        meeting = entries.filter("group >= 0").withColumn("entries", F.octet_length("keys") / 4)
        # Blocks that only one document has are spread evenly, so what they add follows the number of documents.
        own = 12 * n
        largest.append(meeting.groupBy("group").agg(F.sum("entries").alias("n")).agg(F.max("n")).first()[0] - own / 8)
    assert max(largest) < 250


def test_documents_without_ids_keep_what_they_share(documents):
    rows = [(None, f"start{k} " + "same words again " * 9) for k in range(20)]
    found = remove_repeated_passages(documents(rows)).collect()
    assert {(r.doc_id, r.n_removed) for r in found} == {(None, 0)} and len(found) == 20
    assert {r.n_removed > 20 for r in remove_repeated_passages(documents([*rows, (5, rows[0][1])])).collect() if r.doc_id is None} == {True}
