import random

import numpy as np
from pyspark.sql import functions as F

from enrollsight.llm import quality_classifier as quality
from enrollsight.llm import toxicity


def prose(rng, n):
    return " ".join("".join(rng.choice(["an", "er", "in", "on", "th", "es", "ou"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_isotonic_pools_violations():
    assert np.allclose(quality.isotonic(np.ones(5), np.array([0, 1, 0, 1, 1.0])), [0, 0.5, 0.5, 1, 1])


def test_quality_on_held_out_texts(documents, spark):
    rng = random.Random(1)
    texts = {i: prose(rng, 80) if i % 3 else " | ".join(prose(rng, 60).upper().split()) for i in range(900)}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(1, None), (None, 0)], "doc_id long, label int")
    df = documents([*texts.items(), (None, "no id"), (5000, None), (5001, ""), (5002, "word " * 50_000)]).withColumn("statistics", F.lit("x"))
    model = quality.fit_quality(df, labels)
    scores = {r.doc_id: r.score for r in df.select("doc_id", quality.quality_score(model).alias("score")).collect()}
    assert len(scores) == 904 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == (i % 3 > 0) for i in range(600, 900)]) > 0.97


def test_toxic_words_in_disguise(documents, spark):
    # The insults and their disguises are made up for the test.
    rng = random.Random(2)
    insults, disguises = ["idiot", "stupid", "moron"], ["1d10t", "i d i o t", "m0r0n", "stuuupid", "$tupid", "m.o.r.o.n"]
    mixed = lambda words, n=60: " ".join(rng.sample(prose(rng, n).split() + words, n + len(words)))
    texts = {i: mixed([] if i % 3 else rng.choices(insults, k=4)) for i in range(600)}
    hidden = {1000 + i: " ".join([prose(rng, 20), rng.choice(disguises), prose(rng, 9), rng.choice(disguises), prose(rng, 20), rng.choice(disguises)]) for i in range(40)}
    clean = {2000 + i: mixed([]) for i in range(40)}
    odd = [(None, "no id"), (5000, None), (5001, ""), (5002, "a " * 50_000), (5003, "1" * 9999 + "a")]
    df = documents([*texts.items(), *hidden.items(), *clean.items(), *odd]).withColumn("label", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(1, None), (None, 1)], "doc_id long, label int")
    model = toxicity.fit_toxicity(df, labels)
    scores = {r.doc_id: r.score for r in df.select("doc_id", toxicity.toxicity_score(model).alias("score")).collect()}
    assert len(scores) == 685 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([scores[i] >= 0.5 for i in hidden]) > 0.9 and np.mean([scores[i] >= 0.5 for i in clean]) < 0.05


def test_every_form_of_disguise_is_read(documents):
    # The insults and their disguises are made up for the test.
    plain = "the idiot said hello to all of us and an ass will soon see a good little book. stupid idiot, silly ass!"
    characters = toxicity.fit_characters(documents([(i, f"{plain} " * 100) for i in range(50)]))
    disguises = {"idioot": "idiot", "stuupid": "stupid", "idiooot": "idiot", "a$$": "ass", "as5": "ass", "1d10t": "idiot", "i d i o t": "idiot",
                 "i  d  i  o  t": "idiot", "i..d..i..o..t": "idiot", "i - d - i - o - t": "idiot", "a s s  i d i o t": "ass idiot"}
    found = toxicity.restored([f"the {d} said".encode() for d in disguises], characters)
    assert [" ".join(t.split()) for t in found] == [f"the {word} said" for word in disguises.values()]
    assert toxicity.restored([plain.encode()], characters) == [plain]


def test_insults_with_changing_ends(documents, spark):
    # The stems are made up for the test.  Every text has the same sequences of letters; toxic ones have more words of one stem.
    rng = random.Random(3)
    ends = ["an", "er", "in", "on", "th", "es", "ou"]
    texts = {}
    for i in range(600):
        words = prose(rng, 60).split() + ["trumpel" + e for e in ends] + ["grumpel" + e for e in rng.sample(ends, 1 if i % 3 else 4)]
        texts[i] = " ".join(rng.sample(words, len(words)))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(450)], "doc_id long, label int")
    model = toxicity.fit_toxicity(documents(texts.items()), labels)
    found = model.score([texts[i].encode() for i in range(450, 600)]) >= 0.5
    assert np.mean(found[::3]) > 0.95 and np.mean(np.delete(found, slice(None, None, 3))) < 0.05


def test_nothing_to_learn_from(documents, spark):
    df = documents([(1, "a b c"), (2, None)])
    for kinds, share in (([], 0.5), ([(1, 1), (2, 1)], 1.0)):
        labels = spark.createDataFrame(kinds, "doc_id long, label int")
        found = df.select(quality.quality_score(quality.fit_quality(df, labels)).alias("q"), toxicity.toxicity_score(toxicity.fit_toxicity(df, labels)).alias("t"))
        assert all(abs(r.q - share) < 1e-3 and abs(r.t - share) < 1e-3 for r in found.collect())
    none = df.filter("false")
    assert none.select(quality.quality_score(quality.fit_quality(none, labels))).count() == 0
    assert none.select(toxicity.toxicity_score(toxicity.fit_toxicity(none, labels))).count() == 0


def readings(piece, at, text, state, cost, model):
    """Every way to read ``piece`` from ``at`` on, with its cost."""
    if at == len(piece):
        yield cost - model[*state, toxicity.EDGE], text
        return
    char = piece[at]
    if at and char == piece[at - 1] and char.isalpha():
        run = char * 3 in piece[max(at - 2, 0):at + 3]
        yield from readings(piece, at + 1, text, state, cost + (toxicity.REPETITION if run else toxicity.DOUBLING), model)
    for letter in char + toxicity.IMITATED.get(char, ""):
        symbol = ord(letter) - 97 if letter.isalpha() else toxicity.EDGE
        change = toxicity.SUBSTITUTION if letter != char else toxicity.UNREAD if char in toxicity.IMITATED else 0
        yield from readings(piece, at + 1, text + letter, (state[1], symbol), cost + change - model[*state, symbol], model)


def test_restored_words_are_the_likeliest_of_all_readings():
    rng = np.random.default_rng(5)
    changed = 0
    for _ in range(150):
        model = np.log(rng.dirichlet(np.full(toxicity.SYMBOLS, 0.3), (toxicity.SYMBOLS, toxicity.SYMBOLS)) + 1e-9)
        piece = "".join(rng.choice(list("aabilos015$!|"), rng.integers(1, 9)))
        piece += piece[-1] * rng.integers(0, 3)
        wanted = min(readings(piece, 0, "", (toxicity.EDGE, toxicity.EDGE), 0.0, model))[1]
        assert toxicity.restore(piece, model) == wanted
        changed += wanted != piece
    assert changed > 50


def test_quality_weights_solve_the_ridge_problem(documents, spark):
    rng = random.Random(6)
    texts = {i: prose(rng, rng.randint(5, 90)).replace(" ", " | " if i % 3 == 0 and rng.random() < 0.7 else " ") for i in range(400)}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in texts], "doc_id long, label int")
    model = quality.fit_quality(documents(texts.items()), labels)
    fitted = [r.doc_id for r in labels.filter("pmod(xxhash64(doc_id), 5) <> 0").collect()]
    statistics = quality.text_statistics([texts[i].encode() for i in fitted])
    x, y = model.features(statistics), np.array([i % 3 > 0 for i in fitted], float)
    penalty = np.sqrt(quality.RIDGE * len(texts) / quality.FEATURES) * np.eye(x.shape[1])
    wanted = np.linalg.lstsq(np.vstack([x, penalty]), np.append(y, np.zeros(len(penalty))), rcond=None)[0]
    assert np.allclose(model.weights, wanted, atol=1e-6)
    scaled = (statistics - model.mean) / model.spread
    distances = ((scaled[:, None] - scaled) ** 2).sum(2)
    near = (np.abs(scaled) < 6).all(1)
    kernel = np.exp(-distances / (2 * scaled.shape[1]))[near][:, near]
    assert np.abs(x[near, :-1] @ x[near, :-1].T - kernel).mean() < 0.1
