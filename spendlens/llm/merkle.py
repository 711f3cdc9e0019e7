"""A Merkle manifest of a table: one root digest, and for every row the proof that it is under it.

Rows are leaves, ordered by key inside their group.  Sixteen consecutive nodes make
their parent until one is left, the group's subroot; the subroots make the root in the
same way.  Only every second level is stored.  A proof needs all levels: the missing
nodes of each aligned subtree of 256 stored ones are computed again from these, used
for the siblings of its rows, and not kept.

All digests are SHA-256 as lower-case hex text, of inputs joined without separators.
Rows are placed by a range-partitioned sort and handled in subtrees, so a group may
hold any share of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.ranking import with_position
from spendlens.llm.components import stored

FAN_OUT = 16
SUBTREE = FAN_OUT**2  # nodes of one stored level under a node of the next
PATH = "array<struct<before: string, after: string>>"


@dataclass
class Tree:
    """Stored levels of one or more trees (tree, size, at, digest), the lowest first; size is the tree's nodes on that level."""

    levels: list[DataFrame]

    @property
    def tops(self) -> DataFrame:
        """One row for each tree."""
        return self.levels[-1].select("tree", F.col("digest").alias("top"))


@dataclass
class Manifest:
    """`root` is null for an empty table."""

    root: str | None
    columns: list[str]
    key: str
    rows: Tree
    groups: Tree  # its leaves are the subroots, at the group's number


def row_digest(columns: list[str]) -> Column:
    """Digest of the columns in order: `-` for null, else the value's UTF-8 length, a colon and the value."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(digests: Column, start: Column, count: Column) -> Column:
    return F.array_join(F.slice(digests, start + 1, count), "")


def _subtrees(nodes: DataFrame, *others: str) -> DataFrame:
    """Aligned subtrees of stored nodes, with the level between them and their root made again.

    `nodes` lists the stored ones in order, `runs` the digests one level up; a tree's
    only node has no level above it.
    """
    node = F.struct("at", "digest", *others)
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("at") / SUBTREE).alias("block")).agg(F.array_sort(F.collect_list(node)).alias("nodes"))
    digests = F.col("nodes.digest")
    starts = F.sequence(F.lit(0), F.size("nodes") - 1, F.lit(FAN_OUT))
    runs = F.transform(starts, lambda s: F.sha2(_joined(digests, s, F.lit(FAN_OUT)), 256))
    return blocks.withColumn("runs", F.when(F.col("size") > 1, runs).otherwise(digests))


def _tree(leaves: DataFrame) -> Tree:
    """Stores every second level above `leaves` (tree, size, at, digest), up to the level where each tree has one node."""
    levels = [leaves]
    left = leaves.agg(F.max("size")).first()[0] or 0
    while left > 1:
        top = F.when(F.col("size") > FAN_OUT, F.sha2(F.array_join("runs", ""), 256)).otherwise(F.col("runs")[0])
        above = _subtrees(levels[-1]).select("tree", F.ceil(F.col("size") / SUBTREE).alias("size"), F.col("block").alias("at"), top.alias("digest"))
        levels.append(stored(above, "merkle"))
        left = -(-left // SUBTREE)
    return Tree(levels)


def build_manifest(rows: DataFrame, key: str, group: str, columns: list[str]) -> Manifest:
    """The manifest of `rows`, whose digests cover `columns`.

    Groups are ordered by value, null first, and rows by key, null first; rows that
    share a key by digest.  Repeated rows are leaves of their own.
    """
    leaves = stored(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), row_digest(columns).alias("digest")), "merkle")
    placed = with_position(leaves, "group", "key", "digest")
    groups = with_position(placed.groupBy("group").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")), "group", name="tree")
    numbered = placed.alias("row").join(groups.alias("of"), F.col("row.group").eqNullSafe(F.col("of.group")))
    tree = _tree(stored(numbered.select("tree", "size", (F.col("position") - F.col("first")).alias("at"), "digest", "key"), "merkle"))
    n = groups.count()
    subroots = tree.tops.select(F.lit(1).alias("tree"), F.lit(n).cast("long").alias("size"), (F.col("tree") - 1).alias("at"), F.col("top").alias("digest"))
    over = _tree(stored(subroots, "merkle"))
    top = over.tops.first()
    return Manifest(top and top["top"], columns, key, tree, over)


def _with_paths(nodes: DataFrame, above: DataFrame, *others: str) -> DataFrame:
    """Each stored node with its siblings on every level up to the root.

    `above` has the siblings from the next stored level on, by tree and place there.
    """
    c = F.col
    digests = F.col("nodes.digest")

    def siblings(of: Column, i: Column) -> Column:
        inside = i % FAN_OUT
        return F.struct(_joined(of, i - inside, inside).alias("before"), _joined(of, i + 1, FAN_OUT - 1 - inside).alias("after"))

    # F.floor gives the run that a node belongs to.
    own = F.array(siblings(digests, c("i")))
    both = F.concat(own, F.array(siblings(c("runs"), F.floor(c("i") / FAN_OUT).cast("int"))))
    path = F.when(c("size") > FAN_OUT, both).when(c("size") > 1, own).otherwise(F.array().cast(PATH))
    return (
        _subtrees(nodes, *others)
        .join(above.withColumnRenamed("at", "block"), ["tree", "block"])
        .select("tree", "size", "nodes", "runs", "path", "subroot", F.posexplode("nodes").alias("i", "node"))
        .select("tree", "node.*", "subroot", F.concat(path, "path").alias("path"))
    )


def _paths(tree: Tree, above: DataFrame) -> DataFrame:
    """The siblings above the subtrees of the lowest stored level, given those above the trees' tops."""
    for level in reversed(tree.levels[1:]):
        above = _with_paths(level, above).select("tree", "at", "subroot", "path")
    return above


def verify_copy(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Checks a copy of the table row by row against the manifest.

    Gives for each row of the manifest: key, leaf, subroot, root, proof_sha256 (the
    digest of its proof: all siblings up to the root, from left to right on each level),
    folded_root (the root that the copy's row and the proof lead to) and verified.
    Missing rows are not verified and have no folded root; rows that only the copy has
    aren't listed.  If several rows of the copy share a key, the one of least digest counts.
    """
    none = F.array().cast(PATH)
    start = manifest.groups.tops.select("tree", F.lit(0).cast("long").alias("at"), F.col("top").alias("subroot"), none.alias("path"))
    groups = _with_paths(manifest.groups.levels[0], _paths(manifest.groups, start))
    above = groups.select((F.col("at") + 1).alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("subroot"), "path")
    found = copy.select(F.col(manifest.key).alias("copy_key"), row_digest(manifest.columns).alias("found")).groupBy("copy_key").agg(F.min("found").alias("found"))
    leaves = manifest.rows.levels[0].join(found, F.col("key").eqNullSafe(F.col("copy_key")), "left")
    proved = _with_paths(leaves, _paths(manifest.rows, above), "key", "found")
    fold = F.aggregate("path", F.col("found"), lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    root = F.lit(manifest.root).cast("string")
    return proved.select(
        F.col("key").alias(manifest.key), F.col("digest").alias("leaf"), "subroot", root.alias("root"), F.sha2(proof, 256).alias("proof_sha256"), fold.alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
