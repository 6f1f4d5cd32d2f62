"""Toxicity score that sees through disguised spelling.

Writers hide words as ``1d10t``, ``i d i o t`` or ``idiiiot``.  Each piece of text
that may be such a disguise becomes a lattice: every character can stand for
itself or for the letters it imitates, separators between single letters can be
nothing, repeated letters can be one.  A Viterbi search picks the reading that a
character model of the whole corpus finds likeliest, less what each substitution
costs.  A logistic model then scores the restored text by the character
sequences and words that occur in it, and by the beginnings that several of its
words share: inflected and compound insults rarely recur as the same word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollsight.llm.summing import partition_sums
from enrollsight.llm.texts import id_and_text, text_slices, utf8
from enrollsight.sources.workspace import saved

#: What characters imitate; most imitations are digits and signs that look like the letter.
IMITATED = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Costs, in nats, of reading a sign as a letter, of leaving it as it is, and of leaving out a repeated letter.
SUBSTITUTION, UNREAD, REPETITION = 0.7, 2.0, 0.3
#: Cost of leaving out one of just two equal letters, which are ordinary spelling more often than not.
DOUBLING = 6.0
#: Letters a to z, 26 for any other letter, 27 for the edge of a word.
SYMBOLS, EDGE = 28, 27
FEATURE_BITS, GRAM = 19, 5
FEATURES = 1 << FEATURE_BITS
#: Letters of a word's beginning that other words may share.
BEGINNINGS = range(4, 8)
#: Standard errors by which a feature's log ratio of toxic to other texts must differ from 0 for the model to use it.
TELLING = 3
#: Labelled texts that the logistic model is fitted on at most.
TRAINING_ROWS = 20_000

#: Single letters or digits set apart by one separator each, or all by the same two to four.
SPACED = re.compile(r"[^\W_](?:(?:[ .\-_*][^\W_]){2,}|([ .\-_*]{2,4})[^\W_](?:\1[^\W_])+)(?![^\W_])")
_SEPARATORS = re.compile(r"[ .\-_*]")
_AROUND = " \t\n\r.,;:?!\"'()[]{}<>-_*#%&/"


def disguised(text: str, model: np.ndarray) -> list[tuple[int, int]]:
    """Where a lower-case text may hold disguised words, as ascending spans that don't overlap.

    These are words with a digit or sign before or after a letter, a letter three
    times in a row, or one twice where the character model rather expects it once,
    and runs of three or more single letters.  An exclamation mark after a letter
    is punctuation.
    """
    codes = np.frombuffer(f"\n\n{text}\n\n".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (codes - np.uint32(97) < 26) | (codes >= 192)
    digit = codes - np.uint32(48) < 10
    ending = digit | (codes == 36) | (codes == 64) | (codes == 124) | (codes == 43)
    sign = ending | (codes == 33)
    twice = letter[:-2] & (codes[:-2] == codes[1:-1])
    odd = twice & (codes[1:-1] == codes[2:])
    odd |= sign[:-2] & letter[1:-1] | letter[:-2] & ending[1:-1]
    # The model looks two characters back, so these three steps are all that a second letter changes.
    doubled = np.flatnonzero(twice)
    a, b, c = (np.where(letter[at], np.where(codes[at] < 123, codes[at] - np.uint32(97), 26), EDGE)
               for at in (doubled - 1, doubled, doubled + 2))
    odd[doubled[model[a, b, c] - DOUBLING > model[a, b, b] + model[b, b, c]]] = True
    alone = np.flatnonzero((letter | digit)[1:-1] & ~(letter | digit)[:-2] & ~(letter | digit)[2:])
    runs = alone[:-2][(alone[1:-1] - alone[:-2] <= 5) & (alone[2:] - alone[1:-1] <= 5)] - 1
    spans = []
    for start in runs.tolist():
        if (not spans or start >= spans[-1][1]) and (found := SPACED.match(text, start)):
            spans.append(found.span())
    at = np.flatnonzero(odd) - 2
    if len(at):
        spaces = np.flatnonzero((codes == 32) | (codes - np.uint32(9) < 5)) - 2
        words = np.unique(np.searchsorted(spaces, at))
        spans += [(start + 1, end) for start, end in zip(spaces[words - 1].tolist(), spaces[words].tolist())]
        spans = [x for x, before in zip(sorted(spans), [(0, 0), *sorted(spans)]) if x[0] >= before[1]]
    return spans


def symbols(text: str) -> np.ndarray:
    """The characters of a lower-case text in the language model's alphabet; runs of non-letters are one edge."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.where(codes - np.uint32(97) < 26, codes - np.uint32(97), np.where(codes >= 192, 26, EDGE)).astype(np.int64)
    return out[(out != EDGE) | np.append(True, out[:-1] != EDGE)] if len(out) else out


def fit_characters(docs: DataFrame) -> np.ndarray:
    """Log probability of a character after the two before it, from all texts."""

    def count(total, batch):
        texts = batch.column("text").to_pylist()
        for start in range(0, len(texts), 1000):
            # The edges keep the texts apart.
            s = np.concatenate([symbols(f" {t.decode('utf-8', 'replace').lower()} ") for t in texts[start:start + 1000]])
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))

    counts = partition_sums(id_and_text(docs), count, SYMBOLS ** 3).reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = (counts.sum(0) + 0.1) / (counts.sum((0, 1)).sum() + 0.1 * SYMBOLS ** 2) * SYMBOLS
    backed = pairs / pairs.sum(1, keepdims=True)
    return np.log((counts + 20 * backed) / (counts.sum(2, keepdims=True) + 20))


def restore(piece: str, model: np.ndarray) -> str:
    """The likeliest reading of one lower-case piece of disguised text."""
    if SPACED.fullmatch(piece):
        piece = _SEPARATORS.sub("", piece)
    paths = {(EDGE, EDGE): (0.0, "", "")}  # by the last two symbols: cost, text so far, last character read
    for at, char in enumerate(piece):
        # One of two equal letters is dear to leave out, those of a longer run are cheap.
        repetition = REPETITION if char * 3 in piece[max(at - 2, 0):at + 3] else DOUBLING
        reached: dict = {}

        def offer(state, cost, text, last):
            if state not in reached or cost < reached[state][0]:
                reached[state] = (cost, text, last)

        for (a, b), (cost, text, last) in paths.items():
            if char == last and char.isalpha():
                offer((a, b), cost + repetition, text, last)
            for letter in (char, *IMITATED.get(char, "")):
                s = ord(letter) - 97 if "a" <= letter <= "z" else 26 if letter.isalpha() else EDGE
                step = cost - model[a, b, s] + (SUBSTITUTION if letter != char else UNREAD * (char in IMITATED))
                offer((b, s), step, text + letter, char)
        paths = reached
    return min(((cost - model[a, b, EDGE], text) for (a, b), (cost, text, _) in paths.items()))[1]


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of the different words between spaces, and of beginnings that two or more of them share."""
    edges = np.flatnonzero(letters == 32)
    starts, lengths = edges[:-1] + 1, np.diff(edges) - 1
    if not len(starts):
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(max(lengths.max() + 1, BEGINNINGS[-1]), 0x9E3779B1, np.uint64))
    # Each word is hashed with the space after it, so that it differs from a beginning.
    within = np.arange(1, len(letters)) - np.repeat(starts, lengths + 1)
    words = np.add.reduceat(letters[1:] * powers[within], starts - 1)
    order = np.argsort(words)
    words = words[order]
    order = order[np.append(True, words[1:] != words[:-1])]
    starts, lengths = starts[order], lengths[order]
    found, begun = [words], np.zeros(len(starts), np.uint64)
    for k in range(BEGINNINGS[-1]):
        long = lengths > k
        starts, lengths = starts[long], lengths[long]
        begun = begun[long] + letters[starts + k] * powers[k]
        if k + 1 in BEGINNINGS:
            beginnings = np.sort(begun)
            found.append(beginnings[1:][beginnings[1:] == beginnings[:-1]])
    return np.concatenate(found)


def features(text: str) -> np.ndarray:
    """Hashed character sequences, words and shared beginnings of a lower-case text, each once.

    Non-letters count as one space.
    """
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where((codes - np.uint32(97) < 26) | (codes >= 192), codes, np.uint32(32))
    letters = letters[(letters != 32) | np.append(True, letters[:-1] != 32)].astype(np.uint64)
    rolled = np.zeros(max(len(letters) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        rolled = rolled * np.uint64(0x9E3779B1) + letters[k:len(rolled) + k]
    hashes = np.concatenate([rolled, word_hashes(letters)])
    found = np.sort((hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def log_ratios(rows: DataFrame, n: int, positive: float) -> np.ndarray:
    """How much likelier each feature is in texts of label 1, as the size of a log ratio; 0 where chance explains it.

    ``rows(label, found)`` are ``n`` texts, ``positive`` of them with label 1.
    """

    def count(total, batch):
        found = batch.column("found")
        labels = np.repeat(batch.column("label").to_numpy().astype(np.int64), found.value_lengths().to_numpy())
        np.add.at(total, labels * FEATURES + found.flatten().to_numpy(), 1)

    clean, toxic = partition_sums(rows.select("label", "found"), count, 2 * FEATURES).reshape(2, FEATURES) + 1
    ratios = np.abs(np.log(toxic / (positive + 2)) - np.log(clean / (n - positive + 2)))
    return np.where(ratios > TELLING * np.sqrt(1 / toxic + 1 / clean), ratios, 0)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Character model, weights of the features, and the log-odds without any."""

    characters: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        odds = np.array([self.weights[features(t)].sum() for t in restored(texts, self.characters)]) + self.intercept
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def restored(texts: list[bytes], characters: np.ndarray) -> list[str]:
    """Lower-case texts with their disguised words restored."""
    read = lru_cache(maxsize=200_000)(lambda piece: restore(piece, characters))
    out = []
    for text in (t.decode("utf-8", "replace").lower() for t in texts):
        parts, end = [], 0
        for start, stop in disguised(text, characters):
            parts += [text[end:start], read(text[start:stop].strip(_AROUND)), " "]
            end = stop
        out.append("".join([*parts, text[end:]]))
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labels(doc_id, label)`` what separates label 1 from label 0.

    The character model counts all texts.  The logistic model is fitted on up to
    ``training_rows`` labelled ids, those with the lowest hashes.  Labels other
    than 0 and 1 and rows without an id are left out.  Features count by how
    differently often the two kinds of text have them, so that the many that mean
    nothing don't outweigh the few that do.  Without labels of both kinds, or
    without such features, every text gets the share of label 1, or 0.5 if there
    is no label.
    """
    characters = fit_characters(docs)
    known = (labels.filter("label IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def extract(batches):
        for rows, texts in text_slices(batches):
            found = [features(t) for t in restored(texts, characters)]
            yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "found"])

    # At most training_rows rows of two numbers each are broadcast.
    rows = saved(id_and_text(docs).join(F.broadcast(known), "doc_id").select("label", "text")
                 .mapInArrow(extract, "label double, found array<int>"), "toxicity-features")
    n, positive = rows.agg(F.count("*"), F.sum("label")).first()
    ratios = log_ratios(rows, n, positive) if n and 0 < positive < n else np.zeros(FEATURES)
    telling = np.flatnonzero(ratios)
    if not len(telling):
        share = min(max(positive / n, 1e-6), 1 - 1e-6) if n else 0.5
        return ToxicityModel(characters, ratios, float(np.log(share / (1 - share))))

    def vector(found):
        known = np.intersect1d(found, telling, assume_unique=True)
        return SparseVector(len(telling), np.searchsorted(telling, known), ratios[known])

    fitted = (LogisticRegression(regParam=0.0005, standardization=False, maxIter=40)
              .fit(rows.select("label", F.udf(vector, VectorUDT())("found").alias("features"))))
    weights = np.zeros(FEATURES)
    weights[telling] = fitted.coefficients.toArray() * ratios[telling]
    return ToxicityModel(characters, weights, float(fitted.intercept))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Probability of label 1 for a text column; missing and empty texts get the score of a text without features."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return run(utf8(text))
