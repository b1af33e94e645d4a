"""A Merkle manifest of a table: one digest stands for all its rows, and each row can be checked against it.

Every row is a leaf. The leaves of one group (such as a language) form a tree,
and the roots of these trees, in order, form a last tree above them. A node is
the SHA-256 of its children's digests. A level is cut into runs of two; the last
run may hold a single node, which is hashed alone.

Trees are built in aligned blocks of 1024 nodes. Each block is a complete
subtree, so one task builds it, and the roots of the blocks are the leaves of
the next, much smaller level. A tree is persistent: a changed leaf doesn't alter
it but starts a new version, which copies only the nodes above that leaf and
shares all others. The copy goes on above the block along the path of its root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velograph.llm.frames import saved

BLOCK = 1024
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: str | Column) -> Column:
    """The leaf of a row: each field as its UTF-8 length, a colon and its value; null as a hyphen."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def build(leaves: list[str], height: int | None = None) -> list[list[str]]:
    """All levels of a tree, leaves first, up to its root or to the given height."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        below = levels[-1]
        levels.append([node(below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """The path of a leaf to the block's root: for each level the sibling's digest, marked < or > by its side, or '' without one."""
    path = []
    for level in levels[:-1]:
        other = at ^ 1
        path.append(("<" if other < at else ">") + level[other] if other < len(level) else "")
        at //= 2
    return path


def copied_path(leaf: str, path: list[str]) -> str:
    """The root of the version with this leaf: ancestors are hashed anew, their other children shared."""
    for step in path:
        leaf = node([step[1:], leaf] if step[:1] == "<" else [leaf, step[1:]])
    return leaf


def _in_order(leaves: DataFrame, *order: str | Column) -> DataFrame:
    """``leaves`` with ``at``, the place of each in its tree from 0, and ``n``, the size of the tree.

    Rows are sorted across the cluster; a row's place is its place in its
    partition plus the rows of the tree in earlier partitions.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = saved(ordered.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "ordered-leaves")
    held = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part")) - F.col("held")
    parts = held.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n"))
    return placed.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _levels(nodes: pd.DataFrame, block: int) -> list[list[str]]:
    """A block's levels. If its tree has several blocks, each is raised to the full height."""
    return build(nodes["digest"].tolist(), None if nodes["n"].iat[0] <= block else (block - 1).bit_length())


def _block_roots(nodes: DataFrame, block: int) -> DataFrame:
    """The roots of the blocks of ``nodes`` (tree, at, n, digest), as the nodes of the next level."""

    def root(held: pd.DataFrame) -> pd.DataFrame:
        first = held.iloc[0]
        digest = _levels(held.sort_values("at"), block)[-1]
        return pd.DataFrame({"tree": first["tree"], "at": first["at"] // block, "n": -(-first["n"] // block), "digest": digest})

    blocks = nodes.select("tree", "at", "n", "digest").groupBy("tree", F.floor(F.col("at") / block).alias("block"))
    return saved(blocks.applyInPandas(root, "tree string, at long, n long, digest string"), "block-roots")


def _paths(nodes: DataFrame, block: int) -> DataFrame:
    """For each of ``nodes``: tree, at, digest, its path to the tree's root, and that root."""
    if nodes.where("n > 1").isEmpty():
        return nodes.select("tree", "at", "digest", F.expr("cast(array() as array<string>)").alias("path"), F.col("digest").alias("root"))

    def with_path(held: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("at")
        levels, upper = _levels(held, block), above.iloc[0]
        paths = [siblings(levels, i) + list(upper["path"]) for i in range(len(held))]
        return held[["tree", "at", "digest"]].assign(path=paths, root=upper["root"])

    schema = "tree string, at long, digest string, path array<string>, root string"
    return saved(_with_upper(nodes, _paths(_block_roots(nodes, block), block), block).applyInPandas(with_path, schema), "node-paths")


def _with_upper(nodes: DataFrame, upper: DataFrame, block: int):
    """Each block of ``nodes`` together with the path of its root."""
    return nodes.groupBy("tree", F.floor(F.col("at") / block).alias("block")).cogroup(upper.groupBy("tree", F.col("at").alias("block")))


def verify(
    rows: DataFrame, now: dict[str, str], fields: tuple[str, ...] = FIELDS, group: str = "lang", key: str = "doc_id", block: int = BLOCK
) -> DataFrame:
    """Check each row as it is now against the manifest of the rows as recorded.

    ``rows`` holds the recorded ``fields``; ``now`` names, for each field that was
    read again, the column with the value found. Returns for each row: ``key``,
    leaf, subroot (of its group's tree), root (of the manifest), proof_sha256 (the
    siblings' digests on its path, lowest first, hashed together), folded_root (of the version
    with the leaf found now) and verified (whether both roots are equal).

    ``block``, a power of two, is the number of nodes built by one task at a time;
    it changes no digest. Groups are ordered bytewise, null first, and leaves by ``key``, null first,
    then by digest. Rows equal in all fields are leaves of their own. A null
    field is a value like any other. An empty table gives no rows. Other
    columns, whatever their names, play no part.
    """
    recorded, found = leaf_digest(*fields), leaf_digest(*[now.get(f, f) for f in fields])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(F.col(key).alias("key"), tree, recorded.alias("digest"), found.alias("found"))
    leaves = leaves.withColumn("found", F.when(F.col("found") != F.col("digest"), F.col("found")))
    nodes = _in_order(leaves, "key", "digest")

    in_group = _paths(_block_roots(nodes, block), block)
    tops = in_group.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest"))
    tops = _in_order(tops, "group")
    above = _paths(tops, block).select("at", F.col("path").alias("rest"), F.col("root").alias("top"))
    above = tops.select("at", F.col("group").alias("tree")).join(above, "at").drop("at")
    upper = in_group.join(above, "tree").select("tree", "at", F.concat("path", "rest").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root"))

    def check(held: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("at")
        levels, up = _levels(held, block), above.iloc[0]
        proofs, roots = [], []
        for i, (leaf, found) in enumerate(zip(held["digest"], held["found"])):
            path = siblings(levels, i) + list(up["path"])
            proofs.append("".join(step[1:] for step in path))
            roots.append(copied_path(found or leaf, path))
        out = held[["key"]].assign(leaf=held["digest"], subroot=up["subroot"], root=up["root"])
        return out.assign(proof_sha256=[sha256(p.encode()).hexdigest() for p in proofs], folded_root=roots)

    schema = f"key {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    checked = _with_upper(nodes, upper, block).applyInPandas(check, schema)
    return checked.withColumnRenamed("key", key).withColumn("verified", F.col("folded_root") == F.col("root"))
