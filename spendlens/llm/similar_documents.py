"""Groups of documents whose sets of word shingles are similar, found exactly.

Two documents are linked when the Jaccard similarity of their distinct shingles
reaches a threshold.  Linked sets differ in few elements, which gives each pair a
key in common:

* small sets list subsets of a fixed size: all but one element if similar sets may
  differ by one, else every two of the parts that elements are dealt into by hash;
  similar sets have such a subset in common
* large sets are dealt into more parts than similar sets may differ in; similar
  sets have several equal parts, found by scanning the inverted lists of parts; the
  smallest parts, which unlike sets share most often, are left out for it

Listing subsets takes more keys, but fewer unlike sets share one.  Which of the two
a size uses follows from their costs.  Equal sets are one node.
Nodes that share keys form candidate groups; inside a group the links are tested
on the sets themselves, in blocks of limited size, and only as many links are
returned as it takes to connect the nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from spendlens.llm import words as W
from spendlens.llm.components import components, stored

SHINGLE_WORDS = 4
PERCENT = 85
LIST_LENGTH = 8  # sets read for each inverted list that a large set looks up, as a cost
BLOCK_NODES = 1000  # sets of one block that are compared with each other and with another block
_FILTER_BITS = 22


def classes(longest: int, percent: int) -> list[int]:
    """Smallest size of each class; similar sets are in the same class or in neighbouring ones."""
    out = [1, 2]
    while out[-1] <= longest:
        out.append((out[-1] - 1) * 100 // percent + 1)
        if out[-1] <= out[-2]:
            out[-1] = out[-2] + 1
    return [*out, out[-1] * 100 // percent + 1]


def most_different(size: int, percent: int) -> int:
    """In how many elements a set of `size` and a similar one, not smaller, can differ."""
    other = size * 100 // percent
    return (100 - percent) * (size + other) // (100 + percent)


def lists_subsets(parts: int) -> bool:
    """Whether listing every two parts costs less than scanning the lists of single ones."""
    return comb(parts + 1, 2) <= LIST_LENGTH * parts


def set_keys(elements: np.ndarray, bounds: list[int], percent: int) -> np.ndarray:
    """Keys of a set, given as sorted hashes; similar sets have at least one in common."""
    size = len(elements)
    own = int(np.searchsorted(bounds, size, side="right")) - 1
    values = W.mix(elements + np.uint64(0x632BE59BD9B4E019))
    keys = []
    for c in (own, own - 1):
        if c < 0:
            continue
        salt = np.uint64((c + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        if (100 - percent) * (bounds[c + 2] - 1) < 200:
            total = values.sum(dtype=np.uint64)
            keys.append(W.mix(np.array([total]) + salt))
            if (100 - percent) * size >= 100:
                keys.append(W.mix(total - values + salt))
            continue
        differ = most_different(bounds[c + 1] - 1, percent)
        taken = 2 if lists_subsets(differ + 2) else 1
        equal = 3 if taken == 2 else 2 + differ // 5  # parts that similar sets have in common at least
        parts = differ + equal
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        at = np.concatenate([[0], np.searchsorted(elements, edges), [size]])
        sums = np.append(np.uint64(0), np.cumsum(values))
        held = np.diff(at)
        filled = held > 0
        # Of `equal` parts in common, the `taken` largest are never among the smallest of either set.
        large = held >= np.partition(held, equal - taken)[equal - taken]
        own_parts = W.mix(sums[at[1:]] - sums[at[:-1]] + np.arange(1, parts + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        if taken == 2:
            first, second = _every_two(parts)
            keys.append(W.mix(own_parts[first] + own_parts[second] + salt)[(filled[first] | filled[second]) & large[first] & large[second]])
        else:
            keys.append(W.mix(own_parts + salt)[filled & large])
        # With as many empty parts, the equal ones might all be empty.
        if parts - int(filled.sum()) >= equal:
            keys.append(W.mix(np.array([salt + np.uint64(1)])))
    return np.concatenate(keys)


@cache
def _every_two(parts: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(parts, 1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is one shingle."""
    for block in W.blocks(texts, W.ASCII_LOWER, W.NON_SPACE):
        first = block.word_offsets
        all_windows = W.windows(block.hashes, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(all_windows[a : b - size + 1])
            else:
                yield W.windows(block.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def node_of(elements: np.ndarray) -> int:
    """One id for equal sets."""
    total = W.mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))
    return int(W.mix(np.array([total])).view(np.int64)[0])


_KEYED = StructType([StructField("n", LongType()), StructField("node", LongType()), StructField("keys", ArrayType(LongType()))])
_SET = StructType([StructField("node", LongType()), StructField("elements", BinaryType())])


def _keyed(text: Column, size: int, percent: int) -> Column:
    @F.arrow_udf(_KEYED)
    def keyed(texts: pa.Array) -> pa.Array:
        bounds = classes(1 << 10, percent)
        counts, nodes, keys = [], [], [np.zeros(0, np.uint64)]
        for elements in shingle_sets(texts, size):
            while len(elements) >= bounds[-3]:
                bounds = classes(2 * bounds[-1], percent)
            counts.append(len(elements))
            nodes.append(node_of(elements) if len(elements) else None)
            keys.append(set_keys(elements, bounds, percent) if len(elements) else keys[0])
        offsets = np.cumsum([len(k) for k in keys]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), lists], ["n", "node", "keys"])

    return keyed(text)


def _sets_of(docs: DataFrame, wanted: DataFrame, text_col: str, size: int) -> DataFrame:
    """`node` and `elements` of the rows whose doc_id is in `wanted`.

    A bitmap of fixed size tells which rows to look at, so some others come along.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _FILTER_BITS))
    bits = np.zeros(1 << _FILTER_BITS, bool)
    bits[wanted.select(place.alias("p")).distinct().toArrow()["p"].to_numpy()] = True
    sent = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    @F.arrow_udf(_SET)
    def elements(texts: pa.Array, places: pa.Array) -> pa.Array:
        p = places.to_numpy(zero_copy_only=False)
        asked = (sent.value[p >> 3] >> (7 - (p & 7)).astype(np.uint8)) & 1 == 1
        nodes, sets = [None] * len(p), [None] * len(p)
        for i, s in zip(np.flatnonzero(asked).tolist(), shingle_sets(texts.filter(pa.array(asked)), size), strict=True):
            if len(s):
                nodes[i], sets[i] = node_of(s), s.tobytes()
        return pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "elements"])

    return docs.select(elements(F.col(text_col), place).alias("s")).select("s.*").where("node is not null")


def links_in_group(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Enough links between similar sets to connect all that are connected.

    Every two sets not yet connected are compared.  A bitmap of each set, in which
    every element flips a bit, tells how many elements two sets differ in at least,
    so most comparisons end after a few machine words.
    """
    sizes = np.array([len(s) for s in sets])
    words = max(1, 1 << int(sizes.max() // 64).bit_length())
    sketches = np.zeros((len(sets), words), np.uint64)
    for i, s in enumerate(sets):
        np.bitwise_xor.at(sketches[i], ((s >> np.uint64(6)) % np.uint64(words)).astype(np.int64), np.uint64(1) << (s & np.uint64(63)))
    root = np.arange(len(sets))
    for i in range(len(sets) - 1):
        others = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
        if not len(others):
            continue
        allowed = (100 - percent) * (sizes[i] + sizes[others]) // (100 + percent)
        differ = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero((differ <= allowed) & (np.abs(sizes[others] - sizes[i]) <= allowed))
        for j in others[near[np.argsort(differ[near], kind="stable")]].tolist():
            if root[i] != root[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    root[root == root[j]] = root[i]
                    yield int(nodes[i]), int(nodes[j])


def comparison_groups(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """`node` and `root` of the groups to compare within; any two sets that share a key meet in one of them.

    Candidate groups of up to BLOCK_NODES stay as they are.  Larger ones mostly hang
    together by chains, so there the sets that share a key meet under the smallest node
    with that key; near copies share most keys, so each set is in few such groups.
    """
    large = groups.join(groups.groupBy("root").agg(F.count(F.lit(1)).alias("nodes")).where(F.col("nodes") > BLOCK_NODES), "root").select("node")
    large = stored(large, "similar_documents")
    keys = keyed.select("node", "keys").join(large, "node", "left_semi").dropDuplicates(["node"]).select("node", F.explode("keys").alias("key"))
    least = keys.groupBy("key").agg(F.min("node").alias("root"), F.max("node").alias("last")).where("root != last")
    return groups.select("node", "root").join(large, "node", "left_anti").unionByName(keys.join(least, "key").select("node", "root").distinct())


def similar_pairs(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the nodes of each candidate group.

    Small groups are compared several to a task.  A larger group is cut into
    blocks, and every two blocks are compared in a task of their own, so no task
    holds more than two blocks.
    """
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("nodes"))
    blocks = F.ceil(F.col("nodes") / BLOCK_NODES).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    bins = F.lit(1 + groups.count() // BLOCK_NODES)
    dealt = groups.join(sizes, "root").withColumn("blocks", blocks).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "node", "root",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), bins)).otherwise(F.col("root")).alias("task"),
        F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
    )

    def compare(table: pa.Table) -> pa.Table:
        roots, nodes = table["root"].to_numpy(), table["node"].to_numpy()
        held = table["elements"].to_pylist()
        found = []
        order = np.argsort(roots, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
            found += links_in_group(nodes[part], [np.frombuffer(held[i], np.uint64) for i in part.tolist()], percent)
        del held
        W.release_memory()
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return dealt.join(sets, "node").groupBy("task", "first", "second").applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, text_col: str = "text") -> DataFrame:
    """For each row: doc_id, n_shingles, and component_id, the smallest doc_id it is linked to.

    Words are runs of anything but white space, compared with A-Z in lower case.
    A text of fewer than `size` words is one shingle.  Null and empty texts have
    none and are linked with nothing.  Rows without a doc_id take part, but never
    name a component.  Columns other than doc_id are not carried.
    """
    keyed = docs.select("doc_id", _keyed(F.col(text_col), size, percent).alias("k")).select("doc_id", "k.n", "k.node", "k.keys")
    keyed = stored(keyed, "similar_documents")
    shared = keyed.select("node", F.explode("keys").alias("key")).withColumn("low", F.expr("min(node) over (partition by key)"))
    groups = stored(components(shared.where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b"))), "similar_documents")
    wanted = groups.join(keyed.select("node", "doc_id"), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sets = _sets_of(docs, wanted, text_col, size).join(groups.select("node"), "node", "left_semi").dropDuplicates(["node"])
    linked = components(similar_pairs(sets, stored(comparison_groups(keyed, groups), "similar_documents"), percent))
    rooted = keyed.join(linked, "node", "left").select("doc_id", "n", F.coalesce("root", "node").alias("root"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, text_col: str = "text") -> DataFrame:
    """`docs` with only the document of the smallest doc_id of each group.

    The ids to drop are stored first: Spark then knows how few they are and sends them to
    the texts, instead of moving all texts to be joined.
    """
    first = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    ids = similar_groups(docs, size, percent, text_col).where("doc_id is not null").groupBy("doc_id").agg(F.max(first).alias("kept"))
    return docs.join(stored(ids.where("not kept").select("doc_id"), "similar_documents"), "doc_id", "left_anti").select(*docs.columns)
