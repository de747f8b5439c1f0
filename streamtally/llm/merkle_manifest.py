"""A manifest of digests that proves which documents a dataset holds.

Each source has a tree over its documents in order of their ids, and the roots of the sources form one more tree.  On
every level, runs of 16 nodes are hashed into one.  256 neighbours and the two levels above them make an aligned
block, which fits in one row.  The tops of the blocks are the nodes of the next blocks, until a tree has one node left.
What stands beside each path then comes back down from block to block.

A changed document makes a new version of the tree.  The version copies only the ancestors of that document, through
its own block and on through the blocks above, and shares all other nodes with the first version.

- A null value differs from an empty text.  Texts of any length are hashed whole, and only digests are shuffled.
- A null source is a source of its own.  Repeated rows are separate leaves; rows with equal ids are ordered by digest.
- An empty table gives no rows.  Only the five named columns are read, whatever others are called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.common import ascii_lower, let, materialize, table

RUN = 16
BLOCK = RUN * RUN
PATH = "array<struct<before:string,after:string>>"


def digest(texts: Column) -> Column:
    """SHA-256 of an array of texts, concatenated."""
    return F.sha2(F.array_join(texts, ""), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row: each value as ``<bytes>:<text>``, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def number_rows(df: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, each row's position from 0 among the rows of its ``tree`` in ``order``, and ``size``, their number.

    Rows are sorted in ranges, and each range starts at the number of rows in earlier ranges, so one tree may hold any
    share of all rows.
    """
    ranges = materialize(df.repartitionByRange(tree, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy("_tree").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(F.col(tree).alias("_tree"), F.col("_range").alias("_of")).count() \
        .withColumn("_start", F.coalesce(F.sum("count").over(earlier), F.lit(0))) \
        .withColumn("size", F.sum("count").over(Window.partitionBy("_tree"))).drop("count")
    within = F.row_number().over(Window.partitionBy("_range", tree).orderBy(*order)) - 1
    same = (F.col("_range") == F.col("_of")) & F.col(tree).eqNullSafe(F.col("_tree"))
    return ranges.withColumn("_within", within).join(starts, same).withColumn("place", F.col("_start") + F.col("_within")) \
        .drop("_range", "_within", "_tree", "_of", "_start")


def block_levels(nodes: Column, size: Column) -> Column:
    """The levels of one block: its nodes' digests, those of their runs, and its top.

    The only block of a tree of ``size`` nodes ends at the first level with a single node.
    """
    def above(level: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / RUN).cast("int"))
        return F.transform(starts, lambda i: digest(F.slice(level, i * RUN + 1, F.lit(RUN))))

    return let(above(nodes), lambda runs: F.when(size == 1, F.array(nodes)).when(size <= RUN, F.array(nodes, runs))
               .otherwise(F.array(nodes, runs, above(runs))))


def grow(nodes: DataFrame, tree: str) -> list[DataFrame]:
    """Blocks over the nodes (``tree``, ``place``, ``size``, ``digest`` and others), then blocks over their tops, and so on."""
    layers = []
    while True:
        each = F.struct((F.col("place") % BLOCK).cast("int").alias("at"), *[c for c in nodes.columns if c not in (tree, "place", "size")])
        blocks = nodes.groupBy(tree, F.floor(F.col("place") / BLOCK).alias("block")) \
            .agg(F.max("size").alias("size"), F.sort_array(F.collect_list(each)).alias("nodes"))
        blocks = materialize(blocks.withColumn("levels", block_levels(F.col("nodes.digest"), F.col("size")))
                             .withColumn("top", F.get(F.element_at("levels", -1), F.lit(0))))
        layers.append(blocks)
        more = blocks.filter(F.col("size") > BLOCK)
        if more.isEmpty():
            return layers
        nodes = more.select(tree, F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))


def roots(layers: list[DataFrame], tree: str) -> DataFrame:
    """One row for each tree: its ``root``."""
    found = [blocks.filter(F.col("size") <= BLOCK).select(tree, F.col("top").alias("root")) for blocks in layers]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def path_in_block(levels: Column, at: Column) -> Column:
    """What stands before and after a node, and then its ancestors, in their runs up to the top of the block."""
    def step(level: Column, height: Column) -> Column:
        return let(F.floor(at / F.when(height == 0, 1).otherwise(RUN)).cast("int"), lambda i: F.struct(
            F.array_join(F.slice(level, i - i % RUN + 1, i % RUN), "").alias("before"),
            F.array_join(F.slice(level, i + 2, RUN - 1 - i % RUN), "").alias("after")))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step).cast(PATH)


def paths(layers: list[DataFrame], tree: str, ends: DataFrame) -> DataFrame:
    """All nodes of the lowest layer, each with the ``path`` from it to the last root.

    ``ends`` has a row for each tree: a struct ``end``, which all nodes of the tree get, and the ``path`` that goes on
    from the tree's root.
    """
    ends = ends.select(F.col(tree).alias("_tree"), "end", F.col("path").alias("_path"))
    in_tree = F.col(tree).eqNullSafe(F.col("_tree"))
    nodes = None
    for blocks in reversed(layers):
        above = blocks.filter(F.col("size") <= BLOCK).join(ends, in_tree).drop("_tree")
        if nodes is not None:
            tops = nodes.select(F.col(tree).alias("_tree"), F.col("place").alias("_place"), "end", F.col("path").alias("_path"))
            inner = blocks.filter(F.col("size") > BLOCK).join(tops, in_tree & (F.col("block") == F.col("_place"))).drop("_tree", "_place")
            above = above.unionByName(inner)
        rest = [f.name for f in blocks.schema["nodes"].dataType.elementType if f.name != "at"]
        each = above.select(tree, "block", "levels", "end", "_path", F.explode("nodes").alias("node"))
        nodes = each.select(tree, (F.col("block") * BLOCK + F.col("node.at")).alias("place"), *[F.col(f"node.{c}").alias(c) for c in rest],
                            "end", F.concat(path_in_block(F.col("levels"), F.col("node.at")), F.col("_path")).alias("path"))
    return nodes


def copy_ancestors(changed: Column, path: Column) -> Column:
    """A version's own nodes: the changed leaf and the new digests of its ancestors, up to the new root."""
    return F.aggregate(path, F.array(changed), lambda nodes, step: F.concat(nodes, F.array(
        F.sha2(F.concat(step["before"], F.element_at(nodes, -1), step["after"]), 256))))


def manifest(rows: DataFrame) -> DataFrame:
    """Digests and proofs of ``rows`` (``doc_id``, ``source``, ``digest``, ``changed``).

    ``path`` holds the siblings from each leaf to the ``root`` of all.  ``version`` lists the nodes that a version with
    the digest ``changed`` in place of the leaf's copies; the last one is its root.
    """
    layers = grow(number_rows(rows.select("doc_id", "source", "digest", "changed"), "source", ["doc_id", "digest"]), "source")
    sources = roots(layers, "source").select(F.lit(0).alias("all"), "source", F.col("root").alias("digest"))
    upper = grow(number_rows(sources, "all", ["source"]), "all")
    end = roots(upper, "all").select("all", F.struct("root").alias("end"), F.array().cast(PATH).alias("path"))
    over = paths(upper, "all", end).select("source", F.struct("end.root", F.col("digest").alias("subroot")).alias("end"), "path")
    return paths(layers, "source", over).select("doc_id", "source", F.col("digest").alias("leaf"), "end.subroot", "end.root", "path",
                                                F.when(F.col("changed").isNotNull(), copy_ancestors(F.col("changed"), F.col("path"))).alias("version"))


def tampered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and the roots that result when a fifth of them lose their capital letters."""
    docs = table(spark, data_dir, "documents")
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(docs["doc_id"].cast("string")) % 5 == 0
    found = manifest(docs.select("doc_id", "source", leaf(*fields, docs["text"]).alias("digest"),
                                 F.when(tampered, leaf(*fields, ascii_lower(docs["text"]))).alias("changed")))
    folded = F.coalesce(F.element_at("version", -1), F.element_at(copy_ancestors(F.col("leaf"), F.col("path")), -1))
    proof = digest(F.transform("path", lambda s: F.concat(s["before"], s["after"])))
    return found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
