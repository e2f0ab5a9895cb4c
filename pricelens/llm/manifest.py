"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Every row is a leaf. The leaves of a group (a source, say) stand in order, and
each run of three nodes is hashed to one node of the next level until one is
left, the subroot. The subroots are hashed in the same way to the root.

Only every fifth level is stored. A proof needs the siblings on all levels, so
for each aligned subtree between two stored levels the missing nodes are made
again from the stored ones below, handed out as siblings, and forgotten. No
task holds more than one such subtree, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.sharding import with_slots
from pricelens.session import materialize

#: Nodes hashed to one, and levels from one stored level to the next.
RUN, STORED_EVERY = 3, 5
SUBTREE = RUN**STORED_EVERY

_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values in a form that can't be read in two ways: ``-`` for null, else length in bytes, ``:`` and value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the true root only for the true leaf."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def prove_rows(rows: DataFrame, leaf: str, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row.

    ``leaf`` names the column with the leaves' digests. Leaves of a ``group``
    are ordered by ``order``, null first, then by digest; groups by their text's
    UTF-8 bytes, null first, and rows with a null group are a group of their
    own. ``path`` has, from the leaf up, the siblings ``before`` and ``after``
    the node in its run, joined; both are empty in a run of one. All rows stay,
    also repeated ones, and so do all columns not named here. An empty table
    gives an empty result. Pass only the columns that are needed.
    """
    order = [*order, leaf]
    packed = materialize(rows, "manifest-digests").select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.struct(*order).alias("order"),
        F.col(leaf).alias("node"),
        F.struct(*rows.columns).alias("row"),
    )
    sources = _climb(_placed(packed, ["tree", "order"]))
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("order"), "node", F.struct(F.col("tree").alias("of"), "node").alias("row"))
    roots = _climb(_placed(subroots, ["order"]))
    top = roots[-1].select("tree", F.array().cast(_PATH).alias("path"), F.struct(F.col("node").alias("root")).alias("above"))
    proved = _descend(roots, top)
    heads = proved.select(
        F.col("row.of").alias("tree"), "path", F.struct(F.col("row.node").alias("subroot"), "above.root").alias("above")
    )
    return _descend(sources, materialize(heads, "manifest-heads")).select("row.*", "above.*", "path")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each tree by ``order``; add how many ``levels`` are above them.

    The result is written, so that later steps deal it out by subtree and not by tree as the join did.
    """
    placed = materialize(with_slots(nodes.repartitionByRange(*order), "tree", ["order"], "place").drop("order"), "manifest-places")
    powers = F.array(*[F.lit(RUN**i).cast("long") for i in range(40)])
    sizes = placed.groupBy("tree").agg(F.count("*").alias("size"))
    levels = sizes.select("tree", F.size(F.filter(powers, lambda p: p < F.col("size"))).alias("levels"))
    return materialize(placed.join(levels, "tree"), "manifest-leaves")


def _next_level(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * RUN + 1, F.lit(RUN)), ""), 256))


def _subtrees(stored: DataFrame, *columns: str) -> DataFrame:
    """Gather the nodes of a stored level by subtree and make the levels above them again, ``level0`` to the last.

    A tree that ends earlier repeats its last node.
    """
    member = F.struct("place", "node", *columns)
    subtrees = stored.groupBy("tree", "levels", F.floor(F.col("place") / SUBTREE).alias("subtree"))
    subtrees = subtrees.agg(F.array_sort(F.collect_list(member), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("members"))
    subtrees = subtrees.withColumn("level0", F.col("members.node"))
    for level in range(STORED_EVERY):
        below = F.col(f"level{level}")
        subtrees = subtrees.withColumn(f"level{level + 1}", F.when(F.col("levels") > level, _next_level(below)).otherwise(below))
    return subtrees


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels from the leaves up; the last has one node for each tree."""
    stored = [leaves]
    while not stored[-1].filter("levels > 0").isEmpty():
        top = F.get(f"level{STORED_EVERY}", F.lit(0)).alias("node")
        above = _subtrees(stored[-1].select("tree", "levels", "place", "node")).select(
            "tree", F.greatest(F.col("levels") - STORED_EVERY, F.lit(0)).alias("levels"), F.col("subtree").alias("place"), top
        )
        stored.append(materialize(above, "manifest-level"))
    return stored


def _descend(stored: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves' rows with their paths, given the ``path`` of each tree's top node and what is ``above`` it."""
    paths = tops.withColumn("place", F.lit(0).cast("long"))
    for depth, below in enumerate(reversed(stored[:-1])):
        is_leaves = depth == len(stored) - 2
        subtrees = _subtrees(below, *(["row"] if is_leaves else []))
        paths = paths.withColumnsRenamed({"place": "subtree", "path": "upper"})
        joined = subtrees.join(paths, ["tree", "subtree"])

        def path_of(at: Column) -> Column:
            runs = []
            for level in range(STORED_EVERY):
                nodes, place = F.col(f"level{level}"), F.floor(at / RUN**level).cast("int")
                first = place - place % RUN
                before = F.array_join(F.slice(nodes, first + 1, place - first), "")
                after = F.array_join(F.slice(nodes, place + 2, first + RUN - 1 - place), "")
                runs.append(F.when(F.col("levels") > level, F.struct(before.alias("before"), after.alias("after"))))
            return F.filter(F.array(*runs), lambda run: run.isNotNull())

        proved = F.transform("members", lambda member, at: F.struct(member.alias("member"), path_of(at).alias("lower")))
        each = joined.select("tree", "upper", "above", F.inline(proved))
        path = F.concat("lower", "upper").cast(_PATH).alias("path")
        if is_leaves:
            return each.select("tree", "member.row", path, "above")
        paths = materialize(each.select("tree", "member.place", path, "above"), "manifest-paths")
    return stored[0].drop("levels", "node").join(paths.drop("place"), "tree")
