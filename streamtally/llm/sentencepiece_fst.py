"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer is compiled from a model file.  Its normaliser writes spaces as U+2581 and puts one in front; each
piece is an arc from its characters to its id; a character without a piece goes through the arcs of its UTF-8 bytes.
Two neighbouring pieces cost nothing if they stay apart under the model's merges, and infinitely much if a merge
across their border would have come first.  The path of least weight (the tropical semiring's sum) is then the
one encoding that the model gives, and it is found from left to right with one state a position.

Models of the BPE type with the identity normaliser and byte fallback are supported.  No piece has a space after another
character and none has a line break, so a text is composed word by word, and repeated words are looked up.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import table

SPACE = "▁"
CHUNK = re.compile(r" *[^ \n]+| +|\n")
REMEMBERED = 100_000  # chunks in one generation, of which each Python process keeps two
PAIRS = 200_000
Edge = tuple[tuple[str, ...], tuple[float, ...]]


class Transducer:
    """Arcs of a model: pieces with their ids and scores, byte arcs, and what each piece's edges merge from."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int]):
        self.pieces = pieces
        self.ids = {p: i for i, p in enumerate(pieces) if p}
        self.scores = {p: scores[i] for p, i in self.ids.items()}
        self.byte_ids = byte_ids
        byte_ids_of = {i: bytes([b]) for b, i in byte_ids.items()}
        self.characters = {p for p in self.ids if len(p) == 1}
        self.spelled = [byte_ids_of.get(i) or p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.digest = hashlib.sha256(repr((pieces, scores)).encode()).digest()
        self.right: dict[str, Edge] = {}
        self.left: dict[str, Edge] = {}
        for piece in sorted(self.ids, key=len):
            self._add_edges(piece)

    @classmethod
    def load(cls, path: str) -> Transducer:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.vocab_size())
        byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in size]
        return cls([model.id_to_piece(i) if plain[i] else "" for i in size], [model.get_score(i) for i in size], byte_ids)

    def _add_edges(self, piece: str) -> None:
        """Keep the chain of pieces that end (and start) at the piece's border while it is merged, with their scores."""
        parts = self._merge(list(piece), len(piece))
        if len(parts) == 2:
            left, right = parts
            self.right[piece] = (self.right[right][0] + (piece,), self.right[right][1] + (self.scores[piece],))
            self.left[piece] = (self.left[left][0] + (piece,), self.left[left][1] + (self.scores[piece],))
        else:  # one character, or a piece that no merge makes
            self.right[piece] = self.left[piece] = ((piece,), (0.0,))

    def _merge(self, parts: list[str], whole: int) -> list[str]:
        """Merge neighbours by falling score, from the left, short of one piece of ``whole`` characters."""
        while len(parts) > 2:
            best = max(((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))))
            if best[0] == -np.inf:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def apart(self, a: str, b: str) -> bool:
        """Whether the border between two pieces outlasts all merges: the weight of the step is 0, else infinite."""
        ends, end_scores = self.right[a]
        starts, start_scores = self.left[b]
        i = j = 0
        while True:
            across = self.scores.get(ends[i] + starts[j])
            after_a = end_scores[i + 1] if i + 1 < len(ends) else -np.inf
            after_b = start_scores[j + 1] if j + 1 < len(starts) else -np.inf
            if across is not None and across > after_a and across >= after_b:
                return False
            if after_a == after_b == -np.inf:
                return True
            if after_a >= after_b:
                i += 1
            else:
                j += 1

    def path(self, text: str) -> list[str]:
        """The pieces of the shortest path for a text of known characters, without runs of spaces."""
        last: list[str | None] = [None] * len(text)
        pairs = self.pairs
        # The arcs come by the place of their last character, the longest first.
        for end, piece in self.arcs.iter(text):
            if last[end] is not None:
                continue
            start = end - len(piece)
            if start >= 0:
                before = last[start]
                if before is None:
                    continue
                free = pairs.get((before, piece))
                if free is None:
                    free = pairs[before, piece] = self.apart(before, piece)
                if not free:
                    continue
            last[end] = piece
        out, end = [], len(text) - 1
        while end >= 0:
            out.append(last[end])
            end -= len(out[-1])
        return out[::-1]

    def spaces(self, n: int) -> list[str]:
        """A run of spaces: all merges of spaces have one score, so the leftmost comes first."""
        out: list[str] = []
        for _ in range(n):
            out.append(SPACE)
            while len(out) > 1 and out[-2] + out[-1] in self.ids:
                out[-2:] = [out[-2] + out[-1]]
        return out

    def compose(self, chunk: str) -> list[int]:
        """Ids of one chunk, in which spaces stand at the start only."""
        word = chunk.lstrip(" ")
        n = len(chunk) - len(word)
        ids: list[int] = []
        body = SPACE + word if n and word else word
        if n < 2 and body and self.characters.issuperset(body):
            return [self.ids[p] for p in self.path(body)]
        known = ""
        runs: list[str] = []
        for c in body:
            if c in self.ids:
                known += c
            else:
                runs += [known, c]
                known = ""
        runs.append(known)
        before = self.spaces(n - 1 if word and n else n)
        first = self.path(runs[0]) if runs[0] else []
        if n and word and first[0] == SPACE:  # nothing took the last space, so it belongs to the run
            before, first = self.spaces(n), first[1:]
        ids += [self.ids[p] for p in before + first]
        for i, run in enumerate(runs[1:], 1):
            ids += [self.byte_ids[b] for b in run.encode("utf-8", "surrogatepass")] if i % 2 else [self.ids[p] for p in self.path(run)] if run else []
        return ids

    @cached_property
    def pairs(self) -> dict[tuple[str, str], bool]:
        """Weights found so far."""
        return {}

    @cached_property
    def arcs(self) -> ahocorasick.Automaton:
        """All pieces, to be found in a text in one pass."""
        arcs = ahocorasick.Automaton()
        for piece in self.ids:
            arcs.add_word(piece, piece)
        arcs.make_automaton()
        return arcs

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("pairs", "arcs")}

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join([self.spelled[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


class _Chunks(dict):
    """Ids of chunks seen lately, as bytes that can be joined; common words stay, rare ones are forgotten."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(chunk)
        if ids is None:
            if len(self.transducer.pairs) >= PAIRS:
                self.transducer.pairs.clear()
            ids = array("i", self.transducer.compose(chunk)).tobytes()
        self[chunk] = ids
        return ids


def _chunks(digest: bytes, model: Broadcast[Transducer]) -> _Chunks:
    """What earlier tasks of this process composed with the same model, or a new start."""
    if digest not in _composed:
        _composed.clear()
        _composed[digest] = _Chunks(model.value)
    return _composed[digest]


_composed: dict[bytes, _Chunks] = {}


def _encode(digest: bytes, model: Broadcast[Transducer], decoded: str | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunks(digest, model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                encoded = []
                for text in rows.column(rows.schema.get_field_index("_text")):
                    text = text.as_py()
                    # U+2581 in a text means a space to the model.
                    encoded.append(b"".join([chunks[c] for c in CHUNK.findall(" " + text.replace(SPACE, " "))]) if text else b"")
                ends = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                back = {decoded: pa.array([chunks.transducer.decode(array("i", e).tolist()) for e in encoded], pa.string())} if decoded else {}
                yield pa.RecordBatch.from_arrays([c for c, f in zip(rows.columns, rows.schema) if f.name != "_text"] + [ids, *back.values()],
                                                 [f.name for f in rows.schema if f.name != "_text"] + ["token_ids", *back])
    return run


def encode(docs: DataFrame, transducer: Transducer, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add ``token_ids``; null and empty texts have none.  A column of that name is replaced, all others and all rows stay.

    ``decoded`` names a column for the text that the ids stand for, as ``decode`` gives it.  Each task then needs one Python
    process for both ways, not two that each remember words.
    """
    docs = docs.drop(*[c for c in ("token_ids", decoded) if c and c != text])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    model = docs.sparkSession.sparkContext.broadcast(transducer)  # else each task has a copy of its own beside the remembered one
    return docs.withColumn("_text", F.col(text)).mapInArrow(
        _encode(transducer.digest, model, decoded), f"{schema}, token_ids array<int>" + (f", `{decoded}` string" if decoded else ""))


def decode(docs: DataFrame, transducer: Transducer, token_ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that ``token_ids`` stand for; null stays null."""
    @F.pandas_udf("string")
    def run(ids: pd.Series) -> pd.Series:
        return ids.map(lambda own: None if own is None else transducer.decode(own.tolist()))

    return docs.withColumn(text, run(F.col(token_ids)))


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids, and whether decoding them gives the text back."""
    return tokenize(table(spark, data_dir, "documents").select("doc_id", "text"))


def tokenize(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, n_tokens, token_ids, exact) from rows with (doc_id, text)."""
    transducer = Transducer.load(model_path())
    out = encode(docs.select("doc_id", "text"), transducer, decoded="decoded")
    return out.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                      F.coalesce(F.col("decoded") == F.col("text"), F.col("text").isNull()).alias("exact"))
