"""The Merkle manifest against hashes made one by one, on rows made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from pricelens.llm import jobs, manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _proofs(leaves):
    """The root of ``leaves``, and for each leaf its runs on all levels, the node itself left out."""
    runs, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, place in enumerate(places):
            start = place - place % 3
            runs[leaf].append((level[start:place], level[place + 1 : start + 3]))
        places = [place // 3 for place in places]
        level = [_hash(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], runs


def _want(rows):
    """Leaf, subroot, root and digest of the proof of every row."""
    leaves = [_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5])) for r in rows]
    groups = {}
    for row, leaf in zip(rows, leaves):
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf, row))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    proved = {name: _proofs([entry[2] for entry in sorted(groups[name], key=lambda e: e[:3])]) for name in names}
    root, upper = _proofs([proved[name][0] for name in names])
    want = []
    for name, above in zip(names, upper):
        for entry, runs in zip(sorted(groups[name], key=lambda e: e[:3]), proved[name][1]):
            siblings = [s for before, after in runs + above for s in before + after]
            want.append((entry[3][0], entry[2], proved[name][0], root, _hash(*siblings)))
    return want


def test_manifest_matches_hashes_made_one_by_one(spark):
    sources = [("a", 800), (None, 10), ("b", 1), ("", 3), ("é", 243), ("z", 244), ("A", 4)]
    rows = [(i * 7 % 5000, s, None if i % 5 else "en", i, f"té\n{i}" if i % 3 else None) for s, n in sources for i in range(n)]
    rows += [rows[0], rows[0], (None, "a", "en", 1, "x"), (None, "a", "en", 1, "y" * 100_000), (3, "a", None, None, "")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    # A made-up damage: one text lost its line feeds on the way.
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = jobs.audited_documents(documents.withColumn("received_text", received)).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, _want(rows)))
    changed = {(r[0], _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))) for r in rows if r[0] is not None and r[0] % 2 == 0 and "\n" in (r[4] or "")}
    assert {(r["doc_id"], r["leaf"]) for r in got if not r["verified"]} == changed
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_manifest_of_one_and_of_no_row(spark):
    one = spark.createDataFrame([("x", "g", "kept")], "leaf string, tree string, node string")
    (row,) = manifest.prove_rows(one, "leaf", "tree", ["node"]).collect()
    assert tuple(row) == ("x", "g", "kept", "x", "x", [])
    assert manifest.prove_rows(one.limit(0), "leaf", "tree", ["node"]).count() == 0
