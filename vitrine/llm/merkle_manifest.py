"""A Merkle manifest of a document table: one root, and a proof for every document.

Every document is hashed into a leaf.  The leaves of a group (a language) are put in
id order and hashed together eight at a time, level by level, until one hash is left;
the groups' hashes are joined in the same way into the root.  Whoever holds the root
can check a single document with the hashes beside its way up, its *path*.

A leaf's place in its group is written in digits of base eight.  Leaves are rolled up
by grouping one digit away after the other, and each parent nests its children.  Only
three digits are rolled up at a time, so a nested row holds at most 512 leaves however
large a group is; the hashes of these blocks are the leaves of the next round.  On the
way down the nested rows are exploded again, and every node hands its path on to its
children, without a join.

Defined results: a null field counts as such and differs from an empty one; documents
without a group form a group of their own, ahead of the others; rows that repeat an id
stand side by side in the order of their leaf hashes; a single document is its own
root, with an empty path; an empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.frames import written

#: Children of a node, and levels rolled up in one nested row.
FAN, DIGITS = 8, 3

#: The fields that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The hashes to the left and right of a node among its parent's children.
PATH = "array<struct<left: string, right: string>>"


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields; their lengths keep ``ab, c`` apart from ``a, bc``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def merkle_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang",
                    fields: Sequence[str] = FIELDS, more: Sequence[Column] = ()) -> DataFrame:
    """``id``, ``leaf``, ``path``, ``subroot`` (the group's hash) and ``root`` of every row.

    ``more`` are named columns that are computed from the row and returned with it.
    """
    leaves = written(docs.select(
        F.col(group_col).alias("grp"), leaf_hash(*[F.col(f) for f in fields]).alias("hash"),
        F.struct(F.col(id_col).alias("id"), *more).alias("body")), "leaves")
    blocks, subroots = _rolled_up(_in_order(leaves, F.col("body.id")))

    groups = subroots.select(F.lit(None).cast("string").alias("grp"), "hash",
                             F.struct(F.col("grp").alias("id")).alias("body"))
    upper, root = _rolled_up(_in_order(groups, F.col("body.id")))
    start = root.select("grp", "rank", F.array().cast(PATH).alias("path"),
                        F.struct(F.lit(None).cast("string").alias("subroot"),
                                 F.col("hash").alias("root")).alias("top"))
    start = _handed_down(upper, start).select(
        F.col("body.id").alias("grp"), F.lit(0).cast("long").alias("rank"), "path",
        F.struct(F.col("hash").alias("subroot"), F.col("top.root").alias("root")).alias("top"))
    return _handed_down(blocks, start).select(
        "body.id", F.col("hash").alias("leaf"), "path", "top.subroot", "top.root",
        *[f"body.{name}" for name in leaves.schema["body"].dataType.names[1:]])


def siblings_hash(path: str = "path") -> Column:
    """SHA-256 of the hashes of a path, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(
        path, lambda step: F.array(step["left"], step["right"]))), ""), 256)


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf leads to along a path; another one if the leaf was changed."""
    return F.aggregate(path, F.col(leaf), lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]), 256))


def _in_order(leaves: DataFrame, key: Column) -> DataFrame:
    """The leaves with their ``rank`` in their group and the group's size ``n``.

    They are sorted in ranges, and only the number of leaves that each range has of a
    group is summed up over the ranges.
    """
    order = [F.col("grp"), key, F.col("hash")]
    lined = written(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    lined = lined.withColumn("part", F.shiftright("at", 33))
    ranges = lined.groupBy("grp", "part").agg(F.min("at").alias("low"), F.count("*").alias("k"))
    group = Window.partitionBy("grp")
    ranges = ranges.select(
        F.col("grp").alias("g"), F.col("part").alias("p"), F.sum("k").over(group).alias("n"),
        (F.sum("k").over(group.orderBy("part")) - F.col("k") - F.col("low")).alias("shift"))
    return lined.join(ranges, lined["grp"].eqNullSafe(ranges["g"]) & (F.col("part") == F.col("p"))
                      ).select("grp", "n", (F.col("at") + F.col("shift")).alias("rank"),
                               "hash", "body")


def _rolled_up(nodes: DataFrame) -> tuple[list[tuple[int, DataFrame]], DataFrame]:
    """Nested blocks of every round with the level they start at, and one node per group."""
    rounds, level = [], 0
    while True:
        blocks = written(_blocks(nodes, level), "blocks")
        rounds.append((level, blocks))
        level += DIGITS
        nodes = blocks.select("grp", "n", "rank", "hash", F.lit(0).alias("body"))
        if (blocks.agg(F.max("n")).first()[0] or 0) <= FAN ** level:
            return rounds, nodes


def _blocks(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of a level under their ancestors ``DIGITS`` levels up, one row for each."""
    block = F.expr(f"rank DIV {FAN ** DIGITS}")
    nodes = nodes.withColumn("block", block).repartition("grp", "block")
    for k in range(level, level + DIGITS):
        nodes = (nodes.groupBy("grp", "block", "n", F.expr(f"rank DIV {FAN}").alias("rank"))
                 .agg(F.sort_array(F.collect_list(F.struct("rank", "hash", "body"))).alias("body"))
                 .withColumn("hash", F.when(F.col("n") > FAN ** k,
                                            F.sha2(F.array_join("body.hash", ""), 256))
                             .otherwise(F.col("body")[0]["hash"])))
    return nodes.drop("block")


def _handed_down(rounds: list[tuple[int, DataFrame]], above: DataFrame) -> DataFrame:
    """The leaves of the blocks with their paths; ``above`` has those of the groups' nodes."""
    for level, blocks in reversed(rounds):
        nodes = (blocks.select("grp", "rank", "n", "body")
                 .unionByName(above.select("grp", "rank", "path", "top"), allowMissingColumns=True)
                 .groupBy("grp", "rank")
                 .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("n", "body", "path", "top")]))
        for k in reversed(range(level, level + DIGITS)):
            nodes = nodes.select("grp", "n", "path", "top", F.inline(_with_siblings("body"))).select(
                "grp", "n", "rank", "hash", "body", "top",
                F.when(F.col("n") > FAN ** k, F.concat(F.array(F.struct("left", "right")), "path"))
                .otherwise(F.col("path")).alias("path"))
        above = nodes
    return above


def _with_siblings(children: str) -> Column:
    hashes = F.col(children)["hash"]
    return F.transform(children, lambda node, i: F.struct(
        node["rank"].alias("rank"), node["hash"].alias("hash"), node["body"].alias("body"),
        F.array_join(F.slice(hashes, 1, i), "").alias("left"),
        F.array_join(F.slice(hashes, i + 2, FAN), "").alias("right")))
