import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from enrollsight.llm import simhash
from enrollsight.operators.components import connected_components


def slow_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\r\x0b\x0c":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, radius=3):
    """Component label of each position, by comparing everything with everything."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= radius:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_close_pairs_match_a_plain_comparison():
    rng = random.Random(3)
    base = rng.getrandbits(64)
    for radius in (0, 1, 2, 3, 5):
        group = np.array([base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(150)], np.uint64)
        single = np.array([base], np.uint64)
        a, b = simhash.close_pairs([group, single], radius)
        found = sorted((int(x), int(y)) for x, y in zip(a, b))
        wanted = sorted([(int(x), int(y)) for x in group for y in group if bin(int(x) ^ int(y)).count("1") <= radius] + [(base, base)])
        assert found == wanted


def test_masks_cover_every_small_distance():
    masks = simhash.bucket_masks(3)
    rng = random.Random(5)
    for _ in range(2000):
        flips = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(flips & m % (1 << 64) == 0 for m in masks)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(500, 500), (41, 40), (40, 41)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(101, 161)}, **{k: 7 for k in range(8, 40)}, 41: 40}


def made_rows():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(None, "no id here at all"), (3, None), (2, ""), (1, " \t\n"), (70, "One"), (71, "one"), (72, "two words")]
    for k in range(12):
        text = [word() for _ in range(400)]
        for copy in range(4):
            changed = list(text)
            for _ in range(copy):
                changed[rng.randrange(400)] = word()
            rows.append((100 + 10 * k + copy, " ".join(changed)))
    return [*rows, rows[10], (rows[10][0], "another text under the same id"), (900, "long " * 60_000)]


def test_groups_match_brute_force(documents):
    rows = made_rows()
    df = documents(rows).withColumns({"print": F.lit("clash"), "first": F.lit(1), "text_hash": F.lit(None).cast("string")})
    found = simhash.near_duplicates(df).collect()
    assert len(found) == len(rows)
    prints = [slow_fingerprint(t) for _, t in rows]
    label = slow_groups(prints)
    wanted = []
    for (i, _), p, g in zip(rows, prints, label):
        ids = [r[0] for r, x in zip(rows, label) if x == g and r[0] is not None]
        wanted.append((i, p, min(ids) if ids else None))
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.print % (1 << 64), r["first"].doc_id) for r in found), key=key) == sorted(wanted, key=key)


def test_large_buckets_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 8)
    rng = random.Random(2)
    chain = [0]
    for _ in range(200):
        chain.append(chain[-1] ^ 1 << rng.randrange(20))
    prints = spark.createDataFrame([(x,) for x in chain], "print long")
    roots = connected_components(simhash.near_links(prints))
    assert {r.root for r in roots.collect()} == {min(chain)}
    assert roots.count() == len(set(chain)) - 1


def test_one_document_of_each_group_stays(documents, spark):
    rows = made_rows()
    df = documents(rows)
    kept = simhash.keep_first_of_group(df)
    assert kept.columns == df.columns
    label = slow_groups([slow_fingerprint(t) for _, t in rows])
    assert kept.count() == len(set(label))
    assert {r.doc_id for r in kept.collect()} >= {1, 70, 900, None}
    assert simhash.keep_first_of_group(df.filter("false")).count() == 0
