"""Encode texts with a given BPE vocabulary, and decode them again.

A text is cut into passages where its content says so: at white space where a
rolling hash of the characters before it is low.  The same passage is therefore
cut alike in every document, and each distinct one is encoded once in a task; a
new passage takes the ids of its words from those read before.  Cutting may
change how a tokenizer splits its input, so where the two words beside a cut
encode differently together than apart, the passages are joined.  Texts are
encoded whole if the vocabulary has tokens that go on across the end of a word.
The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from enrollsight.llm.texts import id_and_text, text_slices

#: Distinct pieces after which a task starts a new memory; it keeps the one before for pieces that come again.
REMEMBERED = 100_000
#: One in 2**PASSAGE_BITS words ends its passage.
PASSAGE_BITS = 6
#: Pieces handed to the tokenizer at once, which bounds the memory for its results.
AT_ONCE = 10_000
#: Pieces that the tokenizer reads as one input, since each input has a cost of its own.
JOINED = 200
#: Stands between joined pieces.  Its first character doesn't recur in it, so it can't arise where two pieces meet.
SEPARATOR = "\0chunk-end"
#: A token with white space after something else, also as byte-level and sentence-piece vocabularies write it.
ACROSS = re.compile(r"[^\s\u0120\u010a\u0109\u010d\u010b\u010c\u2581][\s\u0120\u010a\u0109\u010d\u010b\u010c\u2581]")
_LAST_WORD, _FIRST_WORD = re.compile(r"\S*\s*\Z"), re.compile(r"\s*\S*")


def whole_text_tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_ends(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The characters' codes, and where white space follows a word."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (codes == 32) | (codes - np.uint32(9) < 5)
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return codes, at[(at >= 4) & (at < len(codes) - 1)]


class Memory:
    """Ids of the pieces that came lately; ``encode`` gives those of new ones."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, cut: list[list[str]]) -> list[bytes]:
        """The ids of texts that are cut into pieces."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        missing = {p for pieces in cut for p in pieces} - self.known.keys()
        self.known.update((p, self.older[p]) for p in missing & self.older.keys())
        new = list(missing - self.known.keys())
        self.known.update(zip(new, self.encode(new)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


class ChunkEncoder:
    """One vocabulary with the passages and words it has encoded and the cuts it has tried."""

    def __init__(self, vocabulary: str):
        self.tokenizer = whole_text_tokenizer(vocabulary)
        self.tokenizer.add_special_tokens([AddedToken(SEPARATOR, normalized=False, special=True)])
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.vocabulary = vocabulary
        self.passages = Memory(lambda new: self.words.ids(self.cut_words(new)))
        self.words = Memory(self.piece_ids)
        self.cuts: dict[int, bool] = {}
        self.joins: dict[tuple[str, str], bool] = {}
        self.words_apart = not (any(map(ACROSS.search, self.tokenizer.get_vocab()))
                                or any(t.lstrip or t.rstrip for t in self.tokenizer.get_added_tokens_decoder().values()))
        probe = ["a", " a", "a b", "a"]
        self.can_join = self.joined_ids(probe) == self.ids(probe)

    @cached_property
    def unchanged(self) -> Tokenizer:
        """The vocabulary without the separator, for texts that happen to hold it."""
        return whole_text_tokenizer(self.vocabulary)

    def ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as little-endian unsigned 32-bit integers."""
        tokenizer = self.unchanged if any(SEPARATOR in p for p in pieces) else self.tokenizer
        return [np.array(e.ids, "<u4").tobytes() for start in range(0, len(pieces), AT_ONCE)
                for e in tokenizer.encode_batch_fast(pieces[start:start + AT_ONCE], add_special_tokens=False)]

    def joined_ids(self, pieces: list[str]) -> list[bytes]:
        """The same ids, from pieces that hold no separator, read many at a time."""
        found = []
        for start in range(0, len(pieces), AT_ONCE):
            some = pieces[start:start + AT_ONCE]
            inputs = [SEPARATOR.join(some[i:i + JOINED]) for i in range(0, len(some), JOINED)]
            for encoded in self.tokenizer.encode_batch_fast(inputs, add_special_tokens=False):
                ids = np.array(encoded.ids, "<u4")
                ends = (np.flatnonzero(ids == self.separator) * 4).tolist()
                data = ids.tobytes()
                found += [data[i:j] for i, j in zip([0, *(e + 4 for e in ends)], [*ends, len(data)])]
        return found

    def piece_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, read many at a time where that is possible."""
        if self.can_join and not any(SEPARATOR in p for p in pieces):
            return self.joined_ids(pieces)
        return self.ids(pieces)

    def cut_passages(self, texts: list[str]) -> list[list[str]]:
        """Cut texts where the rolling hash says so and the words beside the cut encode alike together and apart."""
        if len(self.joins) > REMEMBERED:
            self.joins = {}
        cuts = []
        for text in texts:
            codes, at = word_ends(text)
            rolled = sum(codes[at - k] * np.uint32(31 ** k) for k in range(1, 5)) * np.uint32(2654435769)
            chosen = np.flatnonzero(rolled >> np.uint32(32 - PASSAGE_BITS) == 0)
            bounds = np.concatenate([[0], at, [len(text)]])
            around = zip(*(bounds[chosen + k].tolist() for k in range(3)))
            cuts.append([(cut, (text[start:cut], text[cut:stop])) for start, cut, stop in around])
        new = list({words for places in cuts for _, words in places} - self.joins.keys())
        ids = self.piece_ids([piece for left, right in new for piece in (left + right, left, right)])
        self.joins.update((words, ids[3 * i] == ids[3 * i + 1] + ids[3 * i + 2]) for i, words in enumerate(new))
        ends = [[c for c, words in places if self.joins[words]] for places in cuts]
        return [[t[i:j] for i, j in zip([0, *e], [*e, len(t)])] for t, e in zip(texts, ends)]

    def cut_words(self, passages: list[str]) -> list[list[str]]:
        """Cut passages into words, at the places where encoding apart and together agree.

        No token goes on across a word's end here, so the characters around it decide that.
        """
        # All passages are searched as one text, which takes far fewer steps.
        text, bounds = "".join(passages), np.cumsum([len(p) for p in passages], dtype=np.int64)
        codes, at = word_ends(text)
        edge = np.zeros(len(codes) + 1, bool)
        edge[bounds] = True
        at = at[~edge[at] & ~edge[at + 1]]
        wide = codes.astype(np.uint64)
        around = (wide[at - 1] << np.uint64(42) | wide[at] << np.uint64(21) | wide[at + 1]).tolist()
        for key, cut in {k: c for k, c in zip(around, at.tolist()) if k not in self.cuts}.items():
            left, right = _LAST_WORD.search(text, max(0, cut - 200), cut)[0], _FIRST_WORD.match(text, cut, cut + 200)[0]
            together, *apart = self.ids([left + right, left, right])
            self.cuts[key] = together == b"".join(apart)
        at = at[np.fromiter(map(self.cuts.__getitem__, around), bool, len(around))]
        ends, parts = at.tolist(), np.searchsorted(at, bounds).tolist()
        return [[text[i:j] for i, j in zip([start, *ends[a:b]], [*ends[a:b], stop])]
                for start, stop, a, b in zip([0, *bounds[:-1].tolist()], bounds.tolist(), [0, *parts[:-1]], parts)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts."""
        return self.passages.ids(self.cut_passages(texts)) if self.words_apart else self.ids(texts)

    def decode(self, ids: list[bytes]) -> list[str]:
        return [self.tokenizer.decode(np.frombuffer(i, "<u4").tolist(), skip_special_tokens=False) for i in ids]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text of ``docs`` and decode it again.

    Returns for each row ``doc_id``, ``ids`` (binary: little-endian unsigned
    32-bit token ids) and ``decoded`` (the text those ids stand for).  A missing
    or empty text has no ids and decodes to an empty one.  ``tokenizer_file``, a
    vocabulary in the format of the tokenizers library, is read here once and
    sent along with the tasks, a few MB whatever the table's size.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.  The tokenizer's own threads would leave memory behind in the worker with each task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = ChunkEncoder(vocabulary)
        for rows, texts in text_slices(batches):
            ids = encoder.encode([t.decode("utf-8", "replace") for t in texts])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(encoder.decode(ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids binary, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per encoded document its number of tokens and SHA-256 digests of ids and decoded text."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
