"""Packing tokenised documents into sequences of one length with next to no padding.

Every task packs the documents of its partition in blocks of a few million tokens.  A document of at least one whole
window gives full windows first.  What is left of each document is counted in a histogram of 64 length classes, and
all combinations of up to three classes that fill a window are enumerated.  Non-negative least squares says how often
to repeat each combination so that the histogram is used up.  The counts are rounded and carried out with real
documents.  Documents that the combinations leave over are packed greedily, longest first: they are cut to fill the
gaps of the windows made so far, then new windows.  The last tokens of a block go into sequences whose lengths are
powers of two, which need no padding.

Nothing is shuffled and no block depends on another one, so a task that is repeated gives the same rows.

- A null or empty text has only its end token.  Repeated rows are packed as often as they occur.
- A text of any length is tokenised whole and its tokens are spread over as many windows as they need.
- An empty table gives no rows.  Only the id and text columns are read, whatever others are called.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamtally.llm.common import table

WINDOW = 4096
CLASSES = 64
DEPTH = 3
BLOCK_TOKENS = 1 << 22
END_ID = 2
SEQUENCES_PER_TASK = 1 << 40

# A run of letters before ASCII punctuation (apostrophes aside), white space or the end; or all up to the next white
# space.  The tokeniser always splits at these places, so pieces can be tokenised one by one.
PIECE = re.compile(r"[^\W\d_]++(?=[\t-\r !-&(-/:-@\[-`{-~]|\Z)|[^\t-\r ]+")
KEPT_WORDS = 500_000
KEPT_LENGTH = 32

_kept: dict[str, tuple[dict[str, bytes], dict[str, bytes]]] = {}


class WordTokenizer:
    """Token ids (as little-endian 32-bit integers) of whole texts, put together from the ids of their words.

    The ids of up to ``KEPT_WORDS`` short words, and of as many pieces of words, are kept for later tasks of the same
    Python process.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words, self.pieces = _kept.setdefault(path, ({}, {}))
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces; runs of letters are encoded many at a time and told apart by the tokens that end a word."""
        alone, letters, found = [], [], {}
        for p in pieces:
            (letters if p.isalpha() else alone).append(p)
        groups = [letters[i:i + 256] for i in range(0, len(letters), 256)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            cuts = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(cuts) != len(group):  # a letter that the tokeniser normalises to something else
                alone += group
                continue
            raw = ids.tobytes()
            found.update((p, raw[a:b]) for p, a, b in zip(group, [0, *cuts], cuts))
        found.update(zip(alone, (ids.tobytes() for ids in self._encode(alone))))
        return found

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        split = [PIECE.findall(w) for w in words]
        found = self._encode_pieces(sorted({p for ps in split for p in ps if p not in self.pieces}))
        keep(self.pieces, found)
        known = self.pieces if found.keys() <= self.pieces.keys() else {**found, **{p: self.pieces[p] for ps in split for p in ps if p in self.pieces}}
        return {w: b"".join([known[p] for p in ps]) for w, ps in zip(words, split)}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = [(t or "").split(" ") for t in texts]
        found = self._encode_words(list({w for ws in words for w in ws if w not in self.words}))
        keep(self.words, found)
        if found.keys() <= self.words.keys():
            return [b"".join([self.words[w] for w in ws]) for ws in words]
        return [b"".join([self.words[w] if w in self.words else found[w] for w in ws]) for ws in words]


def keep(known: dict[str, bytes], new: dict[str, bytes]) -> None:
    """Add short entries of ``new`` while there is room."""
    short = [p for p in new if len(p) <= KEPT_LENGTH]
    known.update((p, new[p]) for p in short[:max(0, KEPT_WORDS - len(known))])


def window_combinations(classes: int = CLASSES, depth: int = DEPTH) -> np.ndarray:
    """One column for each way to fill a window with up to ``depth`` length classes; rows count the classes used."""
    ways = [w for d in range(1, depth + 1) for w in combinations_with_replacement(range(1, classes + 1), d) if sum(w) == classes]
    out = np.zeros((classes, len(ways)))
    for column, way in enumerate(ways):
        for c in way:
            out[c - 1, column] += 1
    return out


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that brings ``a @ x`` nearest to ``b``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0))
    for _ in range(3 * a.shape[1]):
        pull = np.where(used, -np.inf, a.T @ (b - a @ x))
        if pull.max() <= tolerance:
            break
        used[pull.argmax()] = True
        while used.any():
            z = np.zeros_like(x)
            z[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (z <= 0)
            if not below.any():
                x = z
                break
            x = x + np.min(x[below] / (x[below] - z[below])) * (z - x)
            used &= x > tolerance
            x[~used] = 0
    return x


def powers_of_two(n: int) -> list[int]:
    return [1 << i for i in reversed(range(n.bit_length())) if n >> i & 1]


def pack_lengths(lengths: np.ndarray, combos: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Pieces ``(document, start, length, sequence, offset)`` that pack documents of the given token counts.

    Sequences are numbered from 0.  Each is full, or as long as a power of two.
    """
    classes = len(combos)
    whole, rest = np.divmod(lengths, window)
    owner = np.repeat(np.arange(len(lengths)), whole)
    full = np.column_stack([owner, window * (np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)),
                            np.full(len(owner), window), np.arange(len(owner)), np.zeros(len(owner), int)])

    left = np.flatnonzero(rest)
    left = left[np.argsort(-rest[left], kind="stable")]
    kind = -(-rest[left] * classes // window)
    pools = {c: left[kind == c] for c in range(1, classes + 1)}
    repeats = np.rint(non_negative_least_squares(combos, np.bincount(kind, minlength=classes + 1)[1:].astype(float))).astype(int)
    taken = dict.fromkeys(pools, 0)
    placed, windows = [], 0
    for way in np.argsort(-repeats, kind="stable"):
        use = {c + 1: int(combos[c, way]) for c in np.flatnonzero(combos[:, way])}
        times = min([repeats[way], *((len(pools[c]) - taken[c]) // k for c, k in use.items())])
        if times <= 0:
            continue
        offset = np.zeros(times, int)
        for c in (c for c, k in use.items() for _ in range(k)):
            docs = pools[c][taken[c]:taken[c] + times]
            placed.append(np.column_stack([docs, np.arange(windows, windows + times), offset]))
            offset = offset + rest[docs]
            taken[c] += times
        windows += times
    placed = np.concatenate(placed) if placed else np.zeros((0, 3), int)

    # Windows are given up again, last first, until the documents left over can fill every gap.
    filled = np.bincount(placed[:, 1], rest[placed[:, 0]], windows).astype(int)
    spare = int(rest[left].sum()) - np.cumsum(filled)
    kept = np.flatnonzero(np.append(0, np.cumsum(window - filled)) <= np.append(int(rest[left].sum()), spare))[-1]
    placed, filled = placed[placed[:, 1] < kept], filled[:kept]
    over = left[~np.isin(left, placed[:, 0])]
    gaps = np.flatnonzero(filled < window)
    more, last = divmod(int(rest[over].sum() - (window - filled[gaps]).sum()), window)
    room = np.concatenate([window - filled[gaps], np.full(more, window), powers_of_two(last)]).astype(int)
    names = np.concatenate([gaps, np.arange(kept, kept + len(room) - len(gaps))]).astype(int)
    begin = np.concatenate([filled[gaps], np.zeros(len(room) - len(gaps), int)])

    room_ends, doc_ends = np.cumsum(room), np.cumsum(rest[over])
    cuts = np.union1d(room_ends, doc_ends).astype(int)
    starts = np.append(0, cuts[:-1]).astype(int)[:len(cuts)]
    box, doc = np.searchsorted(room_ends, starts, "right"), np.searchsorted(doc_ends, starts, "right")
    cut = np.column_stack([over[doc], starts - (doc_ends - rest[over])[doc], cuts - starts, names[box],
                           starts - (room_ends - room)[box] + begin[box]])
    uncut = np.column_stack([placed[:, 0], np.zeros(len(placed), int), rest[placed[:, 0]], placed[:, 1], placed[:, 2]])
    parts = np.concatenate([uncut, cut])
    parts[:, 1] += (whole * window)[parts[:, 0]]
    parts[:, 3] += len(full)
    return np.concatenate([full, parts])


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; one row per piece of a document.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.  ``end_id`` follows each document.
    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's.  ``token_ids`` are
    little-endian unsigned 32-bit integers.
    """
    docs = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in names), T.StructField("token_ids", T.BinaryType())])
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, combos = WordTokenizer(tokenizer), window_combinations()
        ids, tokens, size = [], [], 0
        first = TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def block() -> pa.RecordBatch:
            nonlocal first
            lengths = np.array([len(t) // 4 for t in tokens])
            pieces = pack_lengths(lengths, combos, window)
            doc, start, length, sequence, offset = pieces.T
            cut = [tokens[d][4 * a:4 * (a + n)] for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            columns = [pa.concat_arrays(ids).take(pa.array(doc)), *map(pa.array, (start, length, lengths[doc], sequence + first, offset)), pa.array(cut, pa.binary())]
            first += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids.append(rows.column(0))
                new = [t + end for t in encoder.encode(rows.column(1).to_pylist())]
                tokens += new
                size += sum(map(len, new)) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    ids, tokens, size = [], [], 0
        if tokens:
            yield block()

    return docs.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 4096 tokens, with a checksum of their token ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.selectExpr("doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens", "sequence_id", "offset")
