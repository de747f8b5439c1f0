"""The transducer against the sentencepiece library, and exact round trips, on made-up texts."""

import random

import pytest

from streamtally.llm import sentencepiece_fst
from streamtally.llm.sentencepiece_fst import SPACE, Transducer, decode, encode, model_path, tokenize

PARTS = ["a", "the", "ing", "ed", " ", "  ", "   ", "\n", "\t", "é", "ß", "1", "0", ".", "梦", "😀", "ﬁ", SPACE, "http", "://", "\x00", "X", '"']


@pytest.fixture(scope="module")
def transducer():
    return Transducer.load(model_path())


def test_ids_equal_the_library_and_texts_come_back(spark, transducer):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    r = random.Random(0)
    texts = ["".join(r.choices(PARTS, k=r.randrange(40))) for _ in range(1500)] + [" " * n + "x" for n in range(40)] + [None, "", "word " * 5000, "x" * 20000]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, [0]) for i, t in rows], "doc_id long, text string, token_ids array<int>")
    out = {x["doc_id"]: x for x in decode(encode(docs, transducer), transducer).collect()}
    for i, text in rows:
        assert out[i]["token_ids"] == library.encode(text or "")
        assert out[i]["decoded"] == (text or "").replace(SPACE, " ")


def test_one_python_step_encodes_and_decodes(spark, transducer):
    docs = spark.createDataFrame([(1, "Two  words"), (2, ""), (3, None), (4, f"a{SPACE}b"), (5, "\U0001F600 é\n")], "doc_id long, text string")
    out = tokenize(docs)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    expected = {r["doc_id"]: (r["token_ids"], r["decoded"] == r["text"] or r["text"] is None) for r in decode(encode(docs, transducer), transducer).collect()}
    assert {r["doc_id"]: (r["token_ids"], r["exact"]) for r in out.collect()} == expected
    assert [expected[i][1] for i in range(1, 6)] == [True, True, True, False, True]


def test_common_words_stay_remembered_and_rare_ones_are_forgotten(transducer, monkeypatch):
    composed = []
    compose = transducer.compose
    monkeypatch.setattr(sentencepiece_fst, "REMEMBERED", 10)
    monkeypatch.setattr(transducer, "compose", lambda chunk: composed.append(chunk) or compose(chunk), raising=False)
    chunks = sentencepiece_fst._Chunks(transducer)
    for i in range(200):
        assert chunks[" the"] and chunks[f" word{i}"]
        assert len(chunks) + len(chunks.older) <= 20
    assert composed.count(" the") == 1 and len(composed) == 201
