"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Each row's fields are hashed to a leaf. The leaves of a group, in a fixed order, are hashed in twos until one
digest is left, and the digests of all groups in twos until the root is left. A row's proof holds the digests
beside its path to the root: whoever has the row, its proof and the root can check the row without the dataset.

A leaf's rank in its group is written in binary digits. Grouping by all digits but the last puts two leaves
together, grouping by one digit fewer two of these pairs, and so on, each parent holding its children as
structs. That ends with a block of ``2 ** BLOCK_DIGITS`` leaves, in one row. The blocks' digests are the leaves
of the next tree above, so no row ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlang.storage import materialize

BLOCK_DIGITS = 9

_PATH = "array<struct<left string, right string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of ``fields`` in lower-case hex; each is ``-`` if null, else its UTF-8 length, a colon and its text."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(
        F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)), 256
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by its ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of ``proof`` from leaf to root."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def prove(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``subroot``, the digest of the row's group, ``root`` and ``proof`` to ``leaves``.

    ``leaves`` holds each row's digest in ``leaf``. Groups follow the UTF-8 bytes of the string ``group``, null
    first, and the leaves of a group the column ``order``, null first. Rows that are equal in both follow their
    digests. Every row is a leaf, repeated ones too. Without rows there is no root and no result.
    """
    item = F.struct(*leaves.columns)
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    nodes = leaves.select(tree.alias("tree"), F.col(order).alias("order"), F.col("leaf").alias("digest"), item.alias("item"))
    proven = _climb(_rank(nodes), _join_groups)
    return proven.select("item.*", "subroot", "root", F.col("path").alias("proof"))


def _rank(nodes: DataFrame) -> DataFrame:
    """Number the ``nodes`` of each ``tree`` by ``order`` in ``rank``; ``last`` is the tree's greatest number.

    The nodes are sorted across tasks and written with their place. A node's rank is its distance from the first
    one of its tree in its task, plus the nodes of the tree in the tasks before.
    """
    written = materialize(nodes, "leaves").select("*", F.col("_metadata.row_index").alias("row"))
    keys = ["tree", "order", "digest", "row"]
    placed = written.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("order", "row")
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()), "leaves")
    placed = placed.withColumn("task", F.shiftright("place", 33))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("tree", "task")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
        .withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first"))
        .withColumn("last", F.sum("rows").over(Window.partitionBy("tree")) - 1)
    )
    ranked = placed.join(starts, ["tree", "task"])
    return ranked.select("tree", (F.col("place") + F.col("start")).alias("rank"), "last", "digest", "item")


def _climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``tree``, ``rank``, ``item``, ``path``, ``subroot`` and ``root`` of all ``nodes``.

    ``finish`` adds the last three to the top nodes, one of each tree.
    """
    blocks = materialize(_nest(nodes), "blocks")
    tops = blocks.select("tree", "rank", "last", "digest", F.lit(0).alias("item"))
    above = _climb(tops, finish) if blocks.where("last > 0").limit(1).count() else finish(tops)
    # The path above a block comes to the block's row by grouping both under the block's number.
    rows = blocks.select("tree", "rank", "below").unionByName(
        above.select("tree", "rank", "path", "subroot", "root"), allowMissingColumns=True
    )
    values = [F.first(name, ignorenulls=True).alias(name) for name in ("below", "path", "subroot", "root")]
    whole = rows.groupBy("tree", "rank").agg(*values)
    leaves = _leaves(F.col("below"), BLOCK_DIGITS)
    return whole.select("tree", "path", "subroot", "root", F.explode(leaves).alias("leaf")).select(
        "tree", "leaf.rank", "leaf.item", F.concat("leaf.path", "path").alias("path"), "subroot", "root"
    )


def _nest(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes``, with its ``digest`` and its nodes nested in ``below``.

    ``rank`` and ``last`` are then the numbers of the block and of its tree's last block.
    """
    digits = [f"digit{level}" for level in range(BLOCK_DIGITS)]
    rows = nodes.select(
        "tree",
        F.shiftright("rank", BLOCK_DIGITS).alias("block"),
        *(F.shiftright("rank", level).bitwiseAND(1).alias(digit) for level, digit in enumerate(digits)),
        "last",
        "digest",
        F.struct("rank", "item").alias("below"),
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        kids = [F.first(F.when(F.col(digit) == place, F.struct("digest", "below")), ignorenulls=True) for place in (0, 1)]
        rows = rows.groupBy("tree", "block", *digits[level + 1 :]).agg(
            F.max("last").alias("last"), F.array_compact(F.array(*kids)).alias("kids")
        )
        # A tree ends at its only node, which isn't hashed again.
        ended = F.shiftright("last", level) == 0
        joined = F.sha2(F.array_join("kids.digest", ""), 256)
        rows = rows.withColumn("digest", F.when(ended, F.col("kids")[0]["digest"]).otherwise(joined))
        rows = rows.withColumn("below", F.struct(ended.alias("ended"), "kids"))
    return rows.select(
        "tree", F.col("block").alias("rank"), F.shiftright("last", BLOCK_DIGITS).alias("last"), "digest", "below"
    )


def _leaves(below: Column, height: int) -> Column:
    """All leaves ``height`` levels ``below`` a node, as an array of their rank, item and path to the node."""
    if not height:
        return F.array(F.struct(below["rank"].alias("rank"), below["item"].alias("item"), F.array().cast(_PATH).alias("path")))
    kids = below["kids"]

    def beside(place: Column) -> Column:
        other = F.coalesce(F.get(kids["digest"], 1 - place), F.lit(""))
        return F.struct(
            F.when(place == 1, other).otherwise("").alias("left"), F.when(place == 0, other).otherwise("").alias("right")
        )

    def climb(kid: Column, place: Column) -> Column:
        step = F.when(below["ended"], F.array().cast(_PATH)).otherwise(F.array(beside(place)))
        return F.transform(
            _leaves(kid["below"], height - 1),
            lambda leaf: F.struct(leaf["rank"].alias("rank"), leaf["item"].alias("item"), F.concat(leaf["path"], step).alias("path")),
        )

    return F.flatten(F.transform(kids, climb))


def _finish(tops: DataFrame) -> DataFrame:
    return tops.select("tree", "rank", F.array().cast(_PATH).alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))


def _join_groups(tops: DataFrame) -> DataFrame:
    """Take the groups' top nodes for the leaves of one tree."""
    nodes = tops.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree", "digest").alias("item"))
    proven = _climb(_rank(nodes), _finish)
    return proven.select("item.tree", F.lit(0).cast("long").alias("rank"), "path", F.col("item.digest").alias("subroot"), "root")
