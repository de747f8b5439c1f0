"""Group documents whose sets of word n-grams (shingles) have a Jaccard similarity at or above a limit.

A document is a point: its shingles are hashed into groups, and the number in each group is a coordinate.  The
sum over groups of the smaller of two counts bounds the overlap of two documents, so most pairs are ruled out
without a look at their shingles.

1. *Families.*  Shingles are ordered by how many texts have them, rarest first.  Linked sets share one of their first few
   shingles in this order.  Sets that do are joined to families; links never cross families.
2. *R-tree.*  Each family's points are packed into leaves by size, which keep the largest count of each group.  A point is
   compared with a leaf, then with the leaf's points, by the summed minima.  What this joins makes smaller families,
   in which surviving pairs are verified on their shingles.  A large family is cut into classes of size, then dealt into
   chunks, and each pair of chunks of the same or neighbouring classes is a task of its own; sets further apart in size
   cannot link.  A task returns a spanning forest of its links, not all of them.
3. Connected components of the links group the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.common import UPPER, materialize, small_side, table
from streamtally.llm.graph import components

LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
SPREAD = np.uint64(0x9E3779B97F4A7C15)
COORDINATES = 256
MERGED = 4  # coordinates added up to one for a first, quicker look
LEAF = 32
KEY_BITS = np.uint64((1 << 48) - 1)  # keys that meet by chance cost time only, and short ones shuffle faster
CHUNK = 2000  # sets of a family in one chunk, and their shingles
CHUNK_SHINGLES = 2_000_000
COUNTED = 2.5  # times the share of shingles that a linked set can lack: the share that is counted
LEVELS = [(2, 1 << 27), (8, 1 << 25), (64, 1 << 22)]  # least occurrences, and bits of the table: 21 MB in each Python process
PARTS = 1 << 12  # of the tables, each filled by one group


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; of the whole text if it has fewer words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = _mix(out * SPREAD + hashes[i:i + n])
    return np.unique(out)


def counted(own: np.ndarray, limit: float) -> np.ndarray:
    """Marks the shingles whose occurrences are counted: enough to find a set's rarest ones among them."""
    return (own >> np.uint64(48)).astype(np.int64) < COUNTED * (1 - limit) * (1 << 16)


def _split(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part in which a shingle is counted, and 32 bits that stand for it there."""
    return own & np.uint64(PARTS - 1), (own >> np.uint64(PARTS.bit_length() - 1)).astype(np.uint32)


def rare_keys(own: np.ndarray, tables: list[np.ndarray], limit: float) -> np.ndarray:
    """Keys of the set's rarest shingles, one more than a linked set can lack, without those that no other text has."""
    level = np.full(len(own), len(tables) + 1)
    known = counted(own, limit)
    part, rest = (x.astype(np.int64) for x in _split(own[known]))
    level[known] = 0
    for bits in tables:
        at = rest & 8 * bits.shape[1] - 1
        level[known] += bits[part, at >> 3] >> (at & 7) & 1
    most = len(own) - math.ceil(limit * len(own) - 1e-9) + 1
    rarest = np.argsort(level, kind="stable")[:most]  # of one level, by hash
    return own[rarest[level[rarest] > 0]] & KEY_BITS


def _set_id(own: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(_mix(own * SPREAD).sum(dtype=np.uint64)) + len(own) & (1 << 64) - 1


def _sets(size: int):
    """Each row's set and its number of shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = np.empty(batch.num_rows, np.uint64), np.empty(batch.num_rows, np.int64)
            for i, text in enumerate(batch.column(1)):
                own = shingles(text.as_py(), size)
                ids[i], sizes[i] = _set_id(own), len(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids.view(np.int64), mask=sizes == 0), pa.array(sizes)], ["row", "set", "n_shingles"])
    return run


def _counted_keys(size: int, limit: float):
    """Rows (part, shingles) with the counted shingles of many texts, packed."""
    most = LEVELS[-1][0]  # nobody asks for more occurrences

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles(text.as_py(), size) for text in batch.column(0))
            own, times = np.unique(np.concatenate([s[counted(s, limit)] for s in sets]), return_counts=True)
            part, rest = _split(np.repeat(own, np.minimum(times, most)))
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            ends = pa.py_buffer(np.append(4 * starts, 4 * len(rest)).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(parts), [None, ends, pa.py_buffer(rest[order])])
            yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), packed], ["part", "shingles"])
    return run


def _tables(rows: pa.Table) -> pa.Table:
    """One part's bits of all tables, one after the other."""
    rest, times = np.unique(np.frombuffer(b"".join(rows.column("shingles").to_pylist()), np.uint32), return_counts=True)
    tables = [np.zeros(bits // PARTS, bool) for _, bits in LEVELS]
    for (least, _), bits in zip(LEVELS, tables):
        bits[rest[times >= least] & np.uint32(len(bits) - 1)] = True
    return pa.table({"part": rows.column("part")[:1], "bits": pa.array([np.packbits(np.concatenate(tables), bitorder="little").tobytes()])})


def _rare_keys(size: int, limit: float, tables: Broadcast[list[np.ndarray]]):
    """Rows (key, set) for each text's rarest shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for text in batch.column(0) if len(s := shingles(text.as_py(), size))]
            keys = [rare_keys(s, tables.value, limit) for s in sets]
            if keys:
                owners = np.repeat(np.array([_set_id(s) for s in sets], np.uint64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(owners.view(np.int64))], ["key", "set"])
    return run


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays), kind))


def _point(own: np.ndarray) -> np.ndarray:
    return np.bincount((own & np.uint64(COORDINATES - 1)).astype(np.int64), minlength=COORDINATES).astype(np.int32)


def tree_links(points: np.ndarray, left: np.ndarray, right: np.ndarray, limit: float, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """A spanning forest of the links between the points marked ``left`` and those marked ``right``.

    With ``sets``, pairs that the bound lets through are verified; without, they all count as links.
    """
    sizes = points.sum(axis=1)
    order = np.argsort(sizes, kind="stable")
    inner = order[right[order]]
    leaves = [inner[i:i + LEAF] for i in range(0, len(inner), LEAF)]
    if not leaves:
        return []
    tops = np.stack([points[x].max(axis=0) for x in leaves])
    least = np.array([sizes[x[0]] for x in leaves])
    most = np.array([sizes[x[-1]] for x in leaves])
    root = np.arange(len(points))
    rough = points.reshape(len(points), -1, MERGED).sum(axis=2).astype(np.float32)
    ones = np.ones(rough.shape[1], np.float32)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    share = limit / (1 + limit)  # linked sets overlap in this share of their summed sizes
    links = []
    for q in order[left[order]]:
        n = sizes[q]
        # Leaves are in order of size, so those with sizes in reach are neighbours.
        first, last = np.searchsorted(most, n * limit - 1e-9), np.searchsorted(least, n / limit + 1e-9, side="right")
        near = first + np.flatnonzero(np.minimum(tops[first:last], points[q]).sum(axis=1) >= share * (n + least[first:last]) - 1e-9)
        if not len(near):
            continue
        members = np.concatenate([leaves[leaf] for leaf in near])
        # Fewer coordinates give a larger bound, which already rules out most pairs.
        members = members[np.minimum(rough[members], rough[q]) @ ones >= (share * (n + sizes[members])) * (1 - 1e-6) - 1e-9]
        bound = np.minimum(points[members], points[q]).sum(axis=1)
        for p in members[(bound >= share * (n + sizes[members]) - 1e-9) & (members != q)]:
            if find(p) == find(q):
                continue
            if sets is not None:
                both = len(np.intersect1d(sets[p], sets[q], assume_unique=True))
                if both < limit * (n + sizes[p] - both) - 1e-9:
                    continue
            root[find(p)] = find(q)
            links.append((int(q), int(p)))
    return links


def _family_links(limit: float, verify: bool):
    def run(rows: pa.Table) -> pa.Table:
        ids = rows.column("set").to_numpy()
        side, i, j = (rows.column(c).to_numpy() for c in ("chunk", "i", "j"))
        values = [np.asarray(s.values.to_numpy(zero_copy_only=False)) for s in rows.column("shape")]
        sets = [v.view(np.uint64) for v in values] if verify else None
        points = np.stack([_point(s) for s in sets] if verify else values).astype(np.int32)
        links = tree_links(points, side == i, side == j, limit, sets)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})
    return run


def _shapes(size: int, verify: bool):
    """Each text's set with its shingles, or with its point only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                own = [s for t in batch.slice(part, 512).column(0) if len(s := shingles(t.as_py(), size))]
                if own:
                    ids = np.array([_set_id(s) for s in own], np.uint64).view(np.int64)
                    shapes = _lists([s.view(np.int64) for s in own], pa.int64()) if verify else _lists([_point(s) for s in own], pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(ids), shapes], ["set", "shape"])
    return run


def _dealt(members: DataFrame, limit: float) -> DataFrame:
    """Deal each family's sets (own, component, n) into chunks: (own, component, chunk, low, high).

    A set has to meet those of the chunks ``low`` to ``high`` of its family.  Chunks are numbered by class of size, and
    the sizes of linked sets lie in one class or in two neighbouring ones.
    """
    width = math.log(1 / limit) + 1e-6
    classed = members.withColumn("class", F.floor(F.log("n") / width))
    family = Window.partitionBy("component")
    upto, near = family.orderBy("class"), family.orderBy("class").rangeBetween(-1, 1)
    # Counts come first, so only one row for each class of a family meets in a window.
    chunks = classed.groupBy("component", "class").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles")) \
        .withColumn("large", (F.sum("sets").over(family) > CHUNK) | (F.sum("shingles").over(family) > CHUNK_SHINGLES)) \
        .withColumn("chunks", F.when(F.col("large"), F.greatest(F.ceil(F.col("sets") / CHUNK), F.ceil(F.col("shingles") / CHUNK_SHINGLES))).otherwise(0)) \
        .withColumn("end", F.sum("chunks").over(upto)).withColumn("start", F.col("end") - F.col("chunks")) \
        .withColumns({"low": F.min("start").over(near), "high": F.greatest(F.max("end").over(near) - 1, F.lit(0))})
    return classed.join(chunks, ["component", "class"]).select(
        "own", "component", (F.col("start") + F.pmod(F.xxhash64("own"), F.greatest("chunks", F.lit(1)))).alias("chunk"), "low", "high")


def _links(texts: DataFrame, family: DataFrame, sizes: DataFrame, size: int, limit: float, verify: bool) -> DataFrame:
    """Links (a, b) within each family (id, component), found by a tree over each pair of chunks that may have any."""
    members = family.join(sizes, family["id"] == sizes["set"]).select(F.col("set").alias("own"), "component", "n")
    members = small_side(materialize(_dealt(members, limit)))
    shapes = texts.select("text").mapInArrow(_shapes(size, verify), f"set long, shape array<{'long' if verify else 'int'}>")
    # Copies have one set; one of them stands for all.
    own = shapes.join(members, shapes["set"] == members["own"]).drop("own").dropDuplicates(["set"])
    pairs = F.transform(F.sequence("low", "high"), lambda k: F.struct(F.least(k, "chunk").alias("i"), F.greatest(k, "chunk").alias("j")))
    dealt = own.withColumn("pair", F.explode(pairs)).select("component", "set", "shape", "chunk", "pair.i", "pair.j")
    return dealt.groupBy("component", "i", "j").applyInArrow(_family_links(limit, verify), "a long, b long")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3, limit: float = 0.9) -> DataFrame:
    """Rows of (doc_id, n_shingles, component_id), one for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches, the row's own included.  Words are
    split at ASCII white space, A to Z lower-cased.  A text of fewer than ``size`` words is one shingle; a null or
    blank text has none and links with nothing.  Repeated rows are linked copies.  A null ``doc_id`` is kept and never
    the smallest unless its group has no other.
    """
    texts = docs.select(F.col(doc_id).alias("row"), F.col(text).alias("text"))
    points = materialize(texts.mapInArrow(_sets(size), f"row {dict(docs.dtypes)[doc_id]}, set long, n_shingles long"))
    family = materialize(components(_near(texts.select("text"), size, limit)))

    sizes = points.where("set is not null").groupBy("set").agg(F.max("n_shingles").alias("n"))
    family = materialize(components(materialize(_links(texts, family, sizes, size, limit, verify=False))))
    groups = components(materialize(_links(texts, family, sizes, size, limit, verify=True)))

    named = points.join(groups.withColumnRenamed("id", "set"), "set", "left").select("row", "n_shingles", F.coalesce("component", "set").alias("component"))
    lowest = named.where("component is not null").groupBy("component").agg(F.min("row").alias("component_id"))
    return named.join(lowest, "component", "left").select(
        F.col("row").alias(doc_id), "n_shingles", F.coalesce("component_id", "row").alias("component_id"))


def _frequencies(texts: DataFrame, size: int, limit: float) -> list[np.ndarray]:
    """For each of ``LEVELS``, a bit for each shingle: does it, or another one with this bit, occur so often?"""
    parts = texts.mapInArrow(_counted_keys(size, limit), "part int, shingles binary").groupBy("part").applyInArrow(_tables, "part int, bits binary")
    widths = [bits // PARTS // 8 for _, bits in LEVELS]
    tables = np.zeros((PARTS, sum(widths)), np.uint8)
    for part, bits in materialize(parts).toLocalIterator():
        tables[part] = np.frombuffer(bits, np.uint8)
    return [np.ascontiguousarray(t) for t in np.split(tables, np.cumsum(widths)[:-1], axis=1)]


def _near(texts: DataFrame, size: int, limit: float) -> DataFrame:
    """Edges (a, b) that join all sets that may be linked.

    A set of ``n`` shingles shares at least ``limit * n`` with each set that it links with.  So in any common order of all
    shingles, two linked sets share one of their first ``n - limit * n + 1``.  With the rarest first, most texts
    have so many shingles of their own that they link with nothing, and passages that are everywhere come last.
    The frequencies are rough (tables of bits, which fill up with hundreds of millions of repeated shingles).  That
    costs time but changes nothing, as all sets use the same order.
    """
    tables = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, size, limit))
    keys = materialize(texts.mapInArrow(_rare_keys(size, limit, tables), "key long, set long").distinct())
    tables.unpersist()
    shared = small_side(materialize(keys.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high").drop("high")))
    return materialize(keys.join(shared, "key").where("set <> low").select(F.col("set").alias("a"), F.col("low").alias("b")).distinct())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90 % alike, through any chain of links."""
    return similar_groups(table(spark, data_dir, "documents").select("doc_id", "text"))
