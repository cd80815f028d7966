import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from ledgerlake.llm import token_files
from ledgerlake.sources.files import open_store

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the word tokenizer")


def texts():
    rnd = random.Random(10)
    pieces = ["it's", "ÉTÉ!", "Œuvre.", "İx.", "e\u0301a,", "\u0958.", "µª$$", "Straße,", "été", "x\x0by", " ", "\x1c", "...", "<|endoftext|>", "<|ENDOFTEXT|>", "7up", "ΣΑΣ", "≠", "日本", "The", "\t", "\n"]
    made = ["".join(rnd.choice(pieces) + rnd.choice([" ", "", "\n"]) for _ in range(rnd.choice([1, 40]))) for _ in range(60)]
    return [None, "", " ", *made, "long " * 50_000]


@pytest.mark.parametrize("by_word", [True, False])
def test_files_return_the_ids_of_whole_texts(make_docs, scratch, by_word):
    rows = list(enumerate(texts(), 10)) + [(11, "repeated id"), (None, "no id")]
    manifest = token_files.write_token_files(make_docs(rows), f"{scratch}/a b", TOKENIZER, by_word=by_word)
    got = token_files.read_token_files(manifest).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows if i != 11}
    assert {r["doc_id"]: r["ids"] for r in got if r["doc_id"] != 11} == want
    place = 0
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == place
        place += len(r["ids"])
    named = [r["doc_id"] for r in sorted(got, key=lambda r: r["start"])][1:]
    assert named == sorted(named) and len(got) == len(rows)
    crc = {r["doc_id"]: r["ids_crc32"] for r in token_files.read_token_files(manifest, [12, None], summary=True).collect()}
    assert crc == {i: zlib.crc32(np.array(want[i], "<u4").tobytes()) for i in (12, None)}


def test_a_plain_word_is_encoded_once_whatever_its_case_and_signs(monkeypatch):
    asked = []

    class Counting:
        """A tokenizer that notes what it is asked to encode."""
        def __init__(self, inner):
            object.__setattr__(self, "inner", inner)

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def __setattr__(self, name, value):
            setattr(self.inner, name, value)

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return self.inner.encode_batch_fast(texts, **options)

        @staticmethod
        def from_str(settings):
            return Counting(Tokenizer.from_str(settings))

    monkeypatch.setattr("tokenizers.Tokenizer", Counting)
    with open(TOKENIZER, encoding="utf-8") as file:
        encode = token_files.word_encoder(file.read(), by_word=True)
    monkeypatch.setattr(token_files, "CACHED_WORDS", 0)  # words in use must outlast the cache's limit
    rows = ["Rivers rivers, RIVERS!! (rivers) <|endoftext|> <|ENDOFTEXT|> [Rivers]", None, "rivers$$$ Rivers<|endoftext|>", ""]
    whole = Tokenizer.from_file(TOKENIZER)
    want = [np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in rows]
    for _ in range(3):
        assert encode(pa.array(rows)) == want
        assert encode(pa.array(rows).slice(2)) == want[2:]
    assert asked.count("rivers") == 1 and not {"Rivers", "rivers,", "RIVERS!!", "rivers$$$"} & set(asked)


def test_any_tool_unpacks_a_file_and_damage_is_noticed(make_docs, scratch):
    manifest = token_files.write_token_files(make_docs([(1, "one two"), (2, "three")]).coalesce(1), scratch, TOKENIZER)
    path = next(r["path"] for r in manifest.collect() if r["documents"])
    store, where = open_store(path)
    with open(where, "rb") as file:
        data = file.read()
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert whole.startswith(next(token_files.read_frames(store, where))[2])
    with open(where, "r+b") as file:  # damage made for the test
        file.seek(9)
        file.write(bytes([data[9] ^ 255]))
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.read_frames(store, where))


def test_empty_table(make_docs, scratch):
    manifest = token_files.write_token_files(make_docs([(1, "x")]).limit(0), scratch, TOKENIZER)
    assert token_files.read_token_files(manifest).count() == 0
