"""Packing: every token lies in one piece, and sequences are full or as long as a power of two.

All texts are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamtally.llm import packing

DOCS = "doc_id long, text string, length int"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_cover(pieces, key, place, size):
    """Pieces of one document or sequence follow each other from 0 without a gap."""
    at = {}
    for p in sorted(pieces, key=lambda p: (p[key], p[place])):
        assert p[place] == at.get(p[key], 0)
        at[p[key]] = p[place] + p[size]
    return at


def test_non_negative_least_squares():
    rng = np.random.default_rng(2)
    a, wanted = rng.random((12, 30)), np.zeros(30)
    wanted[[3, 8, 20]] = 5, 1, 7
    x = packing.non_negative_least_squares(a, a @ wanted)
    assert (x >= 0).all() and np.allclose(a @ x, a @ wanted)
    # The best fit to a target outside of what a can reach: no step that keeps x >= 0 brings it nearer.
    b = rng.normal(size=12)
    x = packing.non_negative_least_squares(a, b)
    pull = a.T @ (b - a @ x)
    assert (x >= 0).all() and pull.max() < 1e-6 and abs(pull[x > 0]).max() < 1e-6


@pytest.mark.parametrize("lengths", [[], [1], [4096], [4095, 1], [9000, 5000, 12288], [300] * 5000, [4000] * 40,
                                     [min(20000, 1 + int(random.Random(i).lognormvariate(6, 1.3))) for i in range(3000)]])
def test_pack_lengths(lengths):
    lengths = np.array(lengths, int)
    names = ["doc", "start", "length", "sequence", "offset"]
    pieces = [dict(zip(names, p)) for p in packing.pack_lengths(lengths, packing.window_combinations()).tolist()]
    assert check_cover(pieces, "doc", "start", "length") == dict(enumerate(lengths.tolist()))
    sizes = sorted(check_cover(pieces, "sequence", "offset", "length").values())
    short = [s for s in sizes if s < packing.WINDOW]
    assert max(sizes, default=0) <= packing.WINDOW and len(short) <= 12 and all(s & (s - 1) == 0 for s in short)


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(5).integers(50, 4000, 4000)
    pieces = packing.pack_lengths(lengths, packing.window_combinations())
    assert (np.bincount(pieces[:, 0]) == 1).mean() > 0.7


def test_tokens_equal_the_library(tokenizer):
    texts = ["a.b c—d. é.x ½. A'S'T it's don't.́ x\x1c.\x1c. <|endoftext|> a<|endoftext|>b. \x01 q\x01  z.\xa0.", "", " \n\t ",
             "Σας. ΟΔΟΣ, İx 12.5 a_b _a.", "日本語。漢字, क़ क़a é.é", "word " * 3000 + "x" * 5000]
    encoder, library = packing.WordTokenizer(tokenizer), Tokenizer.from_file(tokenizer)
    for _ in range(2):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([*texts, None])]
        assert got == [library.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]


def test_words_beyond_the_kept_ones(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "KEPT_WORDS", 3)
    monkeypatch.setattr(packing, "_kept", {})
    texts = [f"one two three word{i}. other{i}, one" for i in range(50)]
    library = Tokenizer.from_file(tokenizer)
    got = packing.WordTokenizer(tokenizer).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_documents(spark, tmp_path, tokenizer):
    r = random.Random(4)
    texts = [None, "", "twice", "twice", "long " * 9000] + [" ".join(f"w{r.randrange(99)}" for _ in range(r.randrange(900))) for _ in range(200)]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = [p.asDict() for p in packing.packed_documents(spark, str(tmp_path)).collect()]
    library = Tokenizer.from_file(tokenizer)
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(texts)}
    assert check_cover(pieces, "doc_id", "start", "length") == {i: len(x) for i, x in ids.items()}
    assert all(s == 4096 or s & (s - 1) == 0 for s in check_cover(pieces, "sequence_id", "offset", "length").values())
    for p in pieces:
        assert p["ids_crc32"] == zlib.crc32(ids[p["doc_id"]][p["start"]:p["start"] + p["length"]].tobytes())
        assert p["doc_tokens"] == len(ids[p["doc_id"]])


def test_packing_an_empty_table(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], DOCS), tokenizer).count() == 0
