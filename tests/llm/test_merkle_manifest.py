"""The manifest against a plain tree built in memory.  All rows are made up for the tests."""

import hashlib
import random
import zlib

from streamtally.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row, text):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def climb(nodes, members, paths):
    """The root over ``nodes``; adds to the paths of the documents under each node."""
    at = {doc: i for i, docs in enumerate(members) for doc in docs}
    while len(nodes) > 1:
        for doc, i in at.items():
            first = i - i % 16
            paths[doc].append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
            at[doc] = i // 16
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0] if nodes else None  # no documents, no root


def expected(rows):
    sources = {}
    for row in sorted(rows):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    paths = {row[0]: [] for row in rows}
    subroots = {s: climb([leaf(r, r[4]) for r in sources[s]], [[r[0]] for r in sources[s]], paths) for s in order}
    root = climb([subroots[s] for s in order], [[r[0] for r in sources[s]] for s in order], paths)
    for row in rows:
        text = row[4]
        if text is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
            text = "".join(c.lower() if c.isascii() else c for c in text)
        node = leaf(row, text)
        for before, after in paths[row[0]]:
            node = sha(before, node, after)
        yield row[0], leaf(row, row[4]), subroots[row[1]], root, sha(*[b + a for b, a in paths[row[0]]]), node, node == root


def check(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    got = sorted(tuple(r) for r in merkle_manifest.tampered_documents(spark, str(folder)).collect())
    assert got == sorted(expected(rows))
    return got


def test_trees_of_all_sizes(spark, tmp_path):
    r, ids = random.Random(8), iter(range(10**6))
    sizes = {"one": 1, None: 2, "": 15, "a": 16, "B": 17, "ü": 256, "\U0001f600": 257, "hot": 4500} | {f"s{i}": 1 for i in range(12)}
    texts = [None, "", "Some Text", "lower only", "Ä B", "LONG " * 20000]
    rows = [(next(ids) * 3 - 50, source, r.choice([None, "de"]), r.choice([None, 5]), r.choice(texts[:5]), 1)
            for source, n in sizes.items() for _ in range(n)]
    rows.append((10**9, "one", None, None, texts[5], 1))
    r.shuffle(rows)
    assert 0 < sum(not row[-1] for row in check(spark, tmp_path, rows)) < len(rows) / 4


def test_a_single_document_is_its_own_root(spark, tmp_path):
    (row,) = check(spark, tmp_path, [(3, None, None, None, "x", 1)])
    assert row[1] == row[2] == row[3] and row[4] == sha()


def test_an_empty_table(spark, tmp_path):
    assert check(spark, tmp_path, []) == []


def test_a_version_copies_only_the_ancestors(spark):
    rows = [(i, "s", f"{i:064d}", "c" * 64 if i == 40 else None) for i in range(300)]
    found = {r.doc_id: r for r in merkle_manifest.manifest(spark.createDataFrame(rows, "doc_id long, source string, digest string, changed string")).collect()}
    assert found[39].version is None
    assert len(found[40].version) == len(found[40].path) + 1 == 4 and found[40].version[0] == "c" * 64


def test_repeated_rows_are_separate_leaves(spark):
    rows = [(7, "s", "a" * 64, None)] * 40
    found = merkle_manifest.manifest(spark.createDataFrame(rows, "doc_id long, source string, digest string, changed string")).collect()
    assert len(found) == 40 and {len(r.path) for r in found} == {2}
