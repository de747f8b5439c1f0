"""Score whole documents with a gated recurrent language model.

*Corpus.*  Words are counted over all training texts.  The commonest ``NET_WORDS`` words are predicted one by one, all
others through a few classes (by their letters, last character and length) and their share of the class's count.
Unseen words share the smallest share.

*Network.*  A gated recurrent unit reads the text.  Its output is factored: first the word's class, then the word among
those of its class.  It starts from the corpus's word shares.  In each round every partition trains a copy on all
windows of all its texts by truncated backpropagation in numpy, with the state carried from window to window, and the
copies are averaged by the number of tokens.

*Scoring.*  Texts of like length run side by side.  The state is carried from window to window, so the score is that of
the complete document, at any length and in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import UPPER, ascii_lower, materialize, split_part, table

LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
END = b"\n"  # no word holds white space
NET_WORDS = 4096
CLASS_WORDS = 64
RARE_CLASSES = 8
KNOWN_WORDS = 200_000  # counts that every task holds; those of rarer words are joined
HIDDEN = 32
WINDOW = 64  # tokens in a row through which training goes back
TOKENS_AT_ONCE = 200_000
JOINED_BYTES = 1 << 24  # of the texts that a task scores together
# So much is worked on at once that it stays in the processor's cache.
CACHED_ROWS = 1024
CACHED_INPUTS = 256
CACHED_WEIGHTS = 1 << 14


def _rare_class(word: bytes) -> int:
    return (not word.isascii()) + 2 * (word[-1] < 128 and not word[-1:].isalnum()) + 4 * (len(word) > 8)


def _rare_class_column(word: Column) -> Column:
    """``_rare_class`` as a column."""
    return ((F.octet_length(word) != F.length(word)).cast("int") + 2 * word.rlike(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]\z").cast("int")
            + 4 * (F.octet_length(word) > 8).cast("int"))


class Vocabulary:
    """Counts of common words, and the place of each in the network's output."""

    def __init__(self, words: list[tuple[bytes, int]], rare_mass: list[float], tokens: int, types: int):
        self.place = {w: i for i, (w, _) in enumerate(words)}
        self.counts = np.array([c for _, c in words] or [0], np.float64)
        self.tokens, self.types = tokens, types
        self.net = min(NET_WORDS, len(words))
        # Net words are numbered by frequency; CLASS_WORDS neighbours form a class.  Rare classes follow.
        self.output = np.array([i if i < self.net else NET_WORDS + _rare_class(w) for i, (w, _) in enumerate(words)] or [0], np.int64)
        self.rare_mass = np.array(rare_mass)
        self.start = self._shares()

    def _shares(self) -> np.ndarray:
        net = np.zeros(NET_WORDS)
        net[:self.net] = self.counts[:self.net]
        return np.concatenate([net + 1e-3, self.rare_mass])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows of (word, n) over all texts; each text, null ones too, adds one end token (a line break)."""
    words = F.split(ascii_lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+")
    counts = docs.select(F.explode(words).alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
    return counts.union(docs.agg(F.count("*").alias("n")).select(F.lit(END.decode()), "n").where("n > 0"))


def make_vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end token is always a net word.
    rows = counts.orderBy(F.desc(F.col("word") == END.decode()), F.desc("n"), "word").limit(KNOWN_WORDS).collect()
    words = [(r["word"].encode(), r["n"]) for r in rows]
    masses = np.full(RARE_CLASSES, 0.5)
    for r in counts.groupBy(_rare_class_column(F.col("word")).alias("k")).agg(F.sum(F.col("n") + 0.5).alias("m")).collect():
        masses[r["k"]] += r["m"]
    for w, n in words[:NET_WORDS]:
        masses[_rare_class(w)] -= n + 0.5
    return Vocabulary(words, list(np.maximum(masses, 0.5)), int(tokens), int(types))


class Network:
    """A gated recurrent unit with a class-factored softmax; all weights in one dict of arrays.

    The last row of "class", and of each class in "word", holds the biases.
    """

    CLASSES = NET_WORDS // CLASS_WORDS + RARE_CLASSES

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def start(cls, shares: np.ndarray) -> Network:
        """Small random weights, and biases that give every word its share."""
        r = np.random.default_rng(7)
        classes = np.concatenate([shares[:NET_WORDS].reshape(-1, CLASS_WORDS).sum(axis=1), shares[NET_WORDS:]])
        word = np.zeros((NET_WORDS // CLASS_WORDS, HIDDEN + 1, CLASS_WORDS))
        word[:, HIDDEN] = np.log(shares[:NET_WORDS]).reshape(-1, CLASS_WORDS)
        return cls({k: v.astype(np.float32) for k, v in {
            "input": r.normal(0, 0.3, (NET_WORDS + RARE_CLASSES, 3 * HIDDEN)), "state": r.normal(0, 0.15, (HIDDEN, 3 * HIDDEN)),
            "class": np.vstack([np.zeros((HIDDEN, cls.CLASSES)), np.log(classes / classes.sum())]), "word": word}.items()})

    def state_weights(self) -> np.ndarray:
        """The weights of "state", one matrix for each gate and one for the new share."""
        return np.ascontiguousarray(self.w["state"].reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2))

    @staticmethod
    def step(h: np.ndarray, x: np.ndarray, state_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The state after ``h``; the two gates and what the new share took from ``h``; the new share.

        ``x`` holds the tokens' rows of "input".
        """
        sums = h @ state_weights
        x = x.reshape(len(h), 3, HIDDEN).transpose(1, 0, 2)
        gates = sums[:2]
        gates += x[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        new = gates[1] * sums[2]
        new += x[2]
        np.tanh(new, out=new)
        after = new - h
        after *= gates[0]
        after += h
        return after, sums, new

    def outputs(self, states: np.ndarray, tokens: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each token after each state; with ``grads``, also adds the loss's gradients there.

        A token of -1 is none, and counts nothing.
        """
        group = np.where(tokens < NET_WORDS, tokens // CLASS_WORDS, tokens - NET_WORDS + NET_WORDS // CLASS_WORDS).astype(np.int16)
        order = np.argsort(group, kind="stable")[np.count_nonzero(group < 0):]
        group, word = group[order], tokens[order] % CLASS_WORDS
        inputs = np.ones((len(order), HIDDEN + 1), states.dtype)
        inputs[:, :HIDDEN] = states.take(order, axis=0)
        scores = np.zeros(len(order))
        back = None if grads is None else np.zeros((len(order), HIDDEN), states.dtype)
        _softmax(inputs, group, self.w["class"], scores, back, grads and grads["class"])
        ends = np.searchsorted(group, np.arange(NET_WORDS // CLASS_WORDS + 1))
        for g in np.flatnonzero(np.diff(ends)):
            own = slice(ends[g], ends[g + 1])
            _softmax(inputs[own], word[own], self.w["word"][g], scores[own], None if back is None else back[own], grads and grads["word"][g])
        all_scores = np.zeros(len(tokens))
        all_scores[order] = scores
        if back is None:
            return all_scores, None
        all_back = np.zeros_like(states)
        all_back[order] = back
        return all_scores, all_back

    def gradients(self, tokens: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of one window (time, text) of tokens, -1 past a text's end, and the state after it."""
        grads = {k: np.zeros_like(v) for k, v in self.w.items()}
        rows = np.maximum(tokens, 0)
        x = self.w["input"].take(rows, axis=0)
        weights = self.state_weights()
        states, kept = [h.astype(x.dtype, copy=False)], []
        for now in x:
            after, *others = self.step(states[-1], now, weights)
            states.append(after)
            kept.append(others)
        back = self.outputs(np.concatenate(states[:-1]), tokens.ravel(), grads)[1].reshape(*tokens.shape, HIDDEN)
        # What a change of the state after a step means for the step's sums, from the last step to the first.
        errors, later = x, np.zeros_like(states[0])  # the inputs are not needed any more
        to_state = np.ascontiguousarray(self.w["state"].T)
        for t in range(len(tokens) - 1, -1, -1):
            before, ((update, reset, taken), new) = states[t], kept[t]
            of_update, of_reset, of_taken = errors[t].reshape(len(h), 3, HIDDEN).transpose(1, 0, 2)
            of_new = later * update
            later -= of_new
            change = new - before
            change *= update
            np.multiply(change, later, out=of_update)
            new *= new
            np.subtract(1, new, out=new)
            of_new *= new
            through = of_new * reset
            of_taken[...] = through
            taken *= through
            np.subtract(1, reset, out=reset)
            np.multiply(taken, reset, out=of_reset)
            later += errors[t] @ to_state
            later += back[t]
            grads["state"] += before.T @ errors[t]
            of_taken[...] = of_new
        _add_rows(grads["input"], rows.ravel(), errors.reshape(-1, 3 * HIDDEN))
        n = max(np.count_nonzero(tokens >= 0), 1)
        for g in grads.values():
            g /= n
        return grads, states[-1]

    def log_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole text."""
        total = np.zeros(len(texts))
        weights = self.state_weights()
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for at in range(0, len(order), CACHED_ROWS):
            own = order[at:at + CACHED_ROWS]
            lengths = np.array([len(texts[i]) for i in own])
            h = np.zeros((len(own), HIDDEN), np.float32)
            first = 0
            while live := int((lengths > first).sum()):
                states, tokens, owners = [], [], []
                window = np.full((min(max(1, TOKENS_AT_ONCE // live), lengths[0] - first), live), -1, np.int64)
                for j in range(live):
                    part = texts[own[j]][first:first + len(window)]
                    window[:len(part), j] = part
                for row, n in zip(window, np.searchsorted(-lengths, -np.arange(first, first + len(window)))):
                    states.append(h[:n])
                    tokens.append(row[:n])
                    owners.append(own[:n])
                    h = self.step(h[:n], self.w["input"].take(row[:n], axis=0), weights)[0]
                scores, _ = self.outputs(np.concatenate(states), np.concatenate(tokens))
                total += np.bincount(np.concatenate(owners), scores, minlength=len(texts))
                first += len(window)
        return total


def _softmax(inputs: np.ndarray, chosen: np.ndarray, weights: np.ndarray, scores: np.ndarray, back: np.ndarray | None, grads: np.ndarray | None) -> None:
    """Add the log-probability of the chosen output for each input to ``scores``, and the loss's gradients to ``back`` and ``grads``."""
    for at in range(0, len(inputs), CACHED_INPUTS):
        part = slice(at, at + CACHED_INPUTS)
        own = chosen[part], np.arange(len(chosen[part]))
        p = weights.T @ inputs[part].T  # a row for each output, so that what follows runs along whole rows
        p -= p.max(axis=0)
        scores[part] += p[own]
        np.exp(p, out=p)
        total = p.sum(axis=0)
        scores[part] -= np.log(total)
        if grads is not None:
            p *= 1 / total
            p[own] -= 1
            grads += (p @ inputs[part]).T
            back[part] += p.T @ weights[:HIDDEN].T


def _add_rows(out: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``out`` with its number; numbers may repeat."""
    width = out.shape[1]
    np.add.at(out.reshape(-1), (rows[:, None] * width + np.arange(width)).ravel(), values.ravel())  # much faster than by rows


def _descend(weights: np.ndarray, grads: np.ndarray, first: np.ndarray, second: np.ndarray, step: int, pace: float) -> None:
    """One step of Adam in place, which uses up ``grads``.

    ``first`` and ``second`` are 10 times the running mean of the gradients and 100 times that of their squares.
    """
    spread = (100 * (1 - 0.99 ** step)) ** 0.5
    pace *= spread / (10 * (1 - 0.9 ** step))
    arrays = [a.reshape(-1) for a in (weights, grads, first, second)]
    for at in range(0, weights.size, CACHED_WEIGHTS):
        w, g, m, v = (a[at:at + CACHED_WEIGHTS] for a in arrays)
        m *= 0.9
        m += g
        g *= g
        v *= 0.99
        v += g
        np.sqrt(v, out=g)
        g += 1e-6 * spread
        np.divide(m, g, out=g)
        g *= pace
        w -= g


def _tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "surrogatepass").translate(LOWER).split(), END]


def _train(vocabulary: Vocabulary, network: Network, rate: float = 0.01, texts: int = 128):
    """Train a copy of the network on a partition's texts, so many side by side; returns its weights and the number of tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network({k: v.copy() for k, v in network.w.items()})
        first = {k: np.zeros_like(v) for k, v in net.w.items()}
        second = {k: np.zeros_like(v) for k, v in net.w.items()}
        step, seen = 0, 0
        waiting = (_outputs(vocabulary, _tokens(text.as_py()))[0] for batch in batches for text in batch.column(0))
        held: list[tuple[np.ndarray, np.ndarray]] = []  # what is left of each text, and the state before it
        while held := held + [(text, np.zeros(HIDDEN, np.float32)) for text in islice(waiting, texts - len(held))]:
            window = np.full((WINDOW, len(held)), -1, np.int64)
            for j, (text, _) in enumerate(held):
                window[:len(text), j] = text[:WINDOW]
            grads, h = net.gradients(window, np.stack([state for _, state in held]))
            step += 1
            # The last long texts of a partition run with few others, and weigh no more for it.
            pace = rate * len(held) / texts
            for k, g in grads.items():
                _descend(net.w[k], g, first[k], second[k], step, pace)
            seen += int((window >= 0).sum())
            held = [(text[WINDOW:], h[j]) for j, (text, _) in enumerate(held) if len(text) > WINDOW]
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([k for k in net.w]), pa.array([v.astype(np.float32).tobytes() for v in net.w.values()], pa.binary()),
                                              pa.array([seen] * len(net.w))], ["name", "weights", "seen"])
    return run


def train_network(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", rounds: int = 2) -> Network:
    """Average the copies that the partitions train, ``rounds`` times over."""
    network = Network.start(vocabulary.start)
    for _ in range(rounds):
        # Written first, so that all partitions train at the same time.
        copies = materialize(docs.select(text).mapInArrow(_train(vocabulary, network), "name string, weights binary, seen long"))
        total, seen = {k: np.zeros(v.size) for k, v in network.w.items()}, dict.fromkeys(network.w, 0)
        for r in copies.toLocalIterator():  # one copy of about 2 MB at a time
            total[r["name"]] += np.frombuffer(r["weights"], np.float32) * float(r["seen"])
            seen[r["name"]] += r["seen"]
        if not seen["state"]:
            break  # no texts
        network = Network({k: (total[k] / seen[k]).astype(np.float32).reshape(v.shape) for k, v in network.w.items()})
    return network


def _outputs(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The network's number of each word, and its place among the known words (-1 if rarer)."""
    places = np.fromiter(map(vocabulary.place.get, words, repeat(-1)), np.int64, len(words))
    out = vocabulary.output[places]
    for i in np.flatnonzero(places < 0):
        out[i] = NET_WORDS + _rare_class(words[i])
    return out, places


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``JOINED_BYTES``, so that most long texts run beside others."""
    held, size = [], 0
    for batch in batches:
        if held and size + batch.nbytes > JOINED_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def _score(vocabulary: Vocabulary, network: Network):
    mass = np.log10(vocabulary.rare_mass)
    logs = np.log10(vocabulary.counts + 0.5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows in _joined(batches):
            texts, n_tokens, n_known, base, rare, unsure = [], [], [], [], [], []
            for text in rows.column(1):
                words = _tokens(text.as_py())
                out, places = _outputs(vocabulary, words)
                known = places >= 0
                texts.append(out.astype(np.int16))
                n_tokens.append(len(words))
                n_known.append(int(known.sum()))
                base.append(float(logs[places[known]].sum()))
                # Of a word in a rare class, its share of the class; the rest of the sum is joined later.
                k = out[out >= NET_WORDS] - NET_WORDS
                rare.append(float(logs[places[known & (out >= NET_WORDS)]].sum() - mass[k].sum()))
                unsure.append([words[i].decode("utf-8", "surrogatepass") for i in np.flatnonzero(~known)])
            score = network.log_probability(texts) / np.log(10) + np.array(rare)
            ids = np.arange(row, row + len(texts))
            row += len(texts)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids), *map(pa.array, (n_tokens, n_known, base, score)), pa.array(unsure, pa.list_(pa.string()))],
                                             ["id", "row", "n_tokens", "n_known", "base", "score", "rarer"])
    return run


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, network: Network, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of (doc_id, n_tokens, n_known, base_score, score), one for each row of ``docs``.

    Scores are log10 probabilities of the whole text and its end: ``base_score`` from word counts alone, ``score`` from
    the network.  A null or blank text is its end alone.
    """
    scored = materialize(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _score(vocabulary, network), f"id {dict(docs.dtypes)[doc_id]}, row long, n_tokens long, n_known long, base double, score double, rarer array<string>"))
    rarer = scored.select("row", F.explode("rarer").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    logs = rarer.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("logs"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("found"))
    out = scored.drop("rarer").join(logs, "row", "left").fillna({"logs": 0.0, "found": 0})
    total = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.types + 1)))
    return out.select(F.col("id").alias(doc_id), "n_tokens", (F.col("n_known") + F.col("found")).alias("n_known"),
                      (F.col("base") + F.col("logs") - F.col("n_tokens") * total).alias("base_score"), (F.col("score") + F.col("logs")).alias("score"))


def model_scores_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(split_part(F.col("doc_id"), 5) == 1, F.lit(True))
    known = docs.where(~held_out)
    counts = materialize(count_words(known))
    vocabulary = make_vocabulary(counts)
    scores = score_texts(docs, counts, vocabulary, train_network(known, vocabulary))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
