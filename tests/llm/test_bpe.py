import os

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from enrollsight.llm.bpe import SEPARATOR, ChunkEncoder, encode_documents, token_digests

#: Made-up texts with odd spacing, special tokens, joined accents, contractions and long runs.
TEXTS = [None, "", " ", "  two  spaces ", "It's they'll DON'T 'tis we 're", "tab\there\r\n\r\nand\x0b\x0clines", "e\u0301 cafe\u0301 \u0301 x",
         "<|endoftext|> a <|startoftext|>b <|endoftext|>", "日本語 の テキスト 123 4 5", "non\u00a0breaking\u3000wide \u2028 line", "🙂 🙂🙂 x", "\x00 \x01",
         "ΑΣ ΣΑΣ", f"a{SEPARATOR} {SEPARATOR}b \0{SEPARATOR[1:-1]}", "a" * 5000, "word " * 3000, "x  " * 50 + "\n \n", "The cat sat. The cat sat on the mat; the cat sat."]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        encoder = ChunkEncoder(file.read())
    whole = Tokenizer.from_file(path)
    texts = [t or "" for t in TEXTS]
    for _ in range(2):
        found = encoder.encode(texts)
        assert [np.frombuffer(i, "<u4").tolist() for i in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.decode(found) == [whole.decode(whole.encode(t, add_special_tokens=False).ids, skip_special_tokens=False) for t in texts]


def test_tokens_across_words():
    vocabulary = {t: i for i, t in enumerate(["a", "b", "c", "d", " ", "ab", " c", "ab c"])}
    whole = Tokenizer(models.BPE(vocab=vocabulary, merges=[("a", "b"), (" ", "c"), ("ab", " c")]))
    text = "ddddb c " + "ddab c " * 20
    assert np.frombuffer(ChunkEncoder(whole.to_str()).encode([text])[0], "<u4").tolist() == whole.encode(text).ids


def test_passages_are_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = ChunkEncoder(file.read())
    shared = " ".join(f"word{i * i} and{i}" for i in range(1000))
    first, second = encoder.cut_passages([f"One start. {shared}", f"Quite another beginning: {shared}"])
    assert 20 < len(first) < 200 and first[1:] == second[-len(first) + 1:]


def test_every_row_is_encoded(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    df = documents([*enumerate(TEXTS), (None, "no id"), (3, "same id"), (3, "same id")])
    rows = encode_documents(df, path).collect()
    assert len(rows) == len(TEXTS) + 3
    for r in rows:
        if r.doc_id not in (None, 3):
            assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
    empty = token_digests(encode_documents(df.filter("doc_id < 2"), path)).first()
    assert empty.n_tokens == 0 and empty.ids_sha256 == empty.decoded_sha256
    assert encode_documents(df.filter("false"), path).count() == 0
