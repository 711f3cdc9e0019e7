"""Allow and block rules for web addresses, looked up in cascades of Bloom filters.

A cascade answers membership exactly for every key of a corpus.  Its first level
encodes the listed keys; the second encodes the corpus's keys that the first
takes for listed ones; the third the listed keys that the second would exclude;
and so on until a level makes no mistake.  The corpus is then judged without a
join: every address derives its keys and asks the cascades.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from spendlens.llm.words import mix
from spendlens.session import new_work_dir

KEYS_IN_CASCADE = 4_000_000  # longer lists are split by hash into several cascades
BLOCKED_WORDS = ("ads", "bets", "casino", "cheap", "pills", "porn", "spam", "warez")


class Bloom:
    """A Bloom filter over keys given as pairs of 64-bit hashes."""

    def __init__(self, keys: np.ndarray, error: float, level: int = 0):
        self.level = np.uint64(level)  # keys that meet in one level part in another
        self.hashes = max(1, round(-np.log2(error)))
        self.size = np.uint64(max(64, int(len(keys) * -np.log(error) / np.log(2) ** 2)))
        bits = np.zeros(int(self.size), bool)
        for place in self._places(keys):
            bits[place] = True
        self.bits = np.packbits(bits)

    def _places(self, keys: np.ndarray) -> Iterable[np.ndarray]:
        first = mix(keys[:, 0] + self.level)
        return ((first + np.uint64(i) * (keys[:, 1] | np.uint64(1))) % self.size for i in range(self.hashes))

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for place in self._places(keys):
            found &= (self.bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1
        return found


class Cascade:
    """Exact membership in `listed` for the keys that the filter was built for."""

    def __init__(self, first: Bloom, listed: np.ndarray, mistaken: np.ndarray):
        """`mistaken` are the unlisted keys of the corpus that `first` takes for listed."""
        self.levels = [first]
        inside, outside = mistaken, listed
        while len(inside):
            level = Bloom(inside, 0.5, len(self.levels))
            self.levels.append(level)
            inside, outside = outside[level.has(outside)], inside

    def has(self, keys: np.ndarray) -> np.ndarray:
        """A key belongs if the first level that rejects it is an even one, counted from 1."""
        found = np.full(len(keys), len(self.levels) % 2 == 1)
        open_ = np.arange(len(keys))
        for i, level in enumerate(self.levels):
            inside = level.has(keys[open_])
            found[open_[~inside]] = i % 2 == 1
            open_ = open_[inside]
        return found


def key_hashes(keys: Column) -> Column:
    """Two independent hashes of each key of an array, one after the other."""
    return F.flatten(F.transform(keys, lambda k: F.array(F.xxhash64(k), F.xxhash64(F.lit("second"), k))))


def _pairs(flat: pa.Array) -> np.ndarray:
    return np.asarray(flat).astype(np.int64).view(np.uint64).reshape(-1, 2)


def build_cascades(listed: DataFrame, universe: DataFrame) -> list[Cascade]:
    """Cascades for the column `key` of `listed`, exact for every `hashes` pair of `universe`.

    The driver holds the keys of one cascade at a time and about as many that its
    first level mistakes, whatever the size of the corpus.
    """
    listed = listed.where("key is not null").select(key_hashes(F.array("key")).alias("hashes")).distinct()
    parts = max(1, -(-listed.count() // KEYS_IN_CASCADE))
    total = universe.count()
    out = []
    for part in range(parts):
        own = listed.where(F.pmod(F.col("hashes")[1], F.lit(parts)) == part).toArrow()["hashes"].combine_chunks()
        keys = np.unique(_pairs(own.flatten()), axis=0)
        first = Bloom(keys, min(0.5, max(len(keys), 1) / max(total, 1) / 2**0.5))
        sent = universe.sparkSession.sparkContext.broadcast([first])
        positive = universe.where(_membership(sent)(F.col("hashes"))[0]).toArrow()["hashes"].combine_chunks()
        positive = np.unique(_pairs(positive.flatten()), axis=0)
        known = {tuple(k) for k in keys.tolist()}
        mistaken = np.array([k for k in positive.tolist() if tuple(k) not in known], np.uint64).reshape(-1, 2)
        out.append(Cascade(first, keys, mistaken))
    return out


def _membership(filters: Broadcast) -> Callable[[Column], Column]:
    """For arrays of hash pairs: whether any of the filters has each pair."""

    @F.arrow_udf(ArrayType(BooleanType()))
    def has(hashes: pa.Array) -> pa.Array:
        offsets = np.asarray(hashes.offsets)
        keys = _pairs(hashes.values)[offsets[0] // 2 : offsets[-1] // 2]
        found = np.zeros(len(keys), bool)
        for f in filters.value:
            found |= f.has(keys)
        return pa.ListArray.from_arrays(pa.array((offsets - offsets[0]) // 2, pa.int32()), pa.array(found))

    return has


def with_membership(df: DataFrame, name: str, keys: Column, cascades: list[Cascade]) -> DataFrame:
    """`df` with the members among its keys.  Executors hold one cascade at a time; rows are stored in between."""
    out = df.withColumn("__keys", F.coalesce(keys, F.array().cast("array<string>"))).withColumn(name, F.array().cast("array<string>"))
    for i, cascade in enumerate(cascades):
        if i:
            path = new_work_dir(df.sparkSession, "url_filter")
            out.write.parquet(path)
            out = df.sparkSession.read.parquet(path)
        inside = _membership(df.sparkSession.sparkContext.broadcast([cascade]))(key_hashes(F.col("__keys")))
        out = out.withColumn("__in", inside)
        members = F.filter(F.col("__keys"), lambda k, j: F.col("__in")[j])
        out = out.withColumn(name, F.array_union(name, members)).drop("__in")
    return out.drop("__keys")


def host_of(url: Column) -> Column:
    """Host in lower case: after the first `://` up to `/`, `?`, `#` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Path: after the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit: a domain and the beginning of the path, in the lengths that rules have."""
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)), lambda p: p.isNotNull())
    return F.flatten(F.transform(host_suffixes(host), lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def suspicious_hosts(hosts: DataFrame, blocked_words: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """The hosts (column `key`) with a blocked word between dots and hyphens."""
    return hosts.where(F.arrays_overlap(F.split("key", r"[.\-]"), F.array(*map(F.lit, blocked_words))))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], blocked_words: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """`pages` with host, path, rule and verdict.

    `rules` are (verdict, host, path); one fits its host and all subdomains if the
    address's path starts with its path, and the longest wins.  Without a rule, a
    host with a blocked word is blocked and any other address allowed, null ones
    and those without a host included.  Every row is kept; existing columns of the
    four names are replaced.
    """
    spark: SparkSession = pages.sparkSession
    lengths = sorted({len(path) for _, _, path in rules})
    split = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    keys = F.coalesce(rule_keys(F.col("host"), F.col("path"), lengths), F.array().cast("array<string>")) if rules else F.array().cast("array<string>")
    domains = F.transform(host_suffixes(F.col("host")), lambda h: F.concat(F.lit("host:"), h))
    stored = new_work_dir(spark, "url_keys")
    split.select(F.explode(F.array_union(keys, domains)).alias("key")).distinct().write.parquet(stored)
    known = spark.read.parquet(stored)
    universe = known.select(key_hashes(F.array("key")).alias("hashes"))

    def listed(verdict: str) -> DataFrame:
        return spark.createDataFrame([(host + path,) for v, host, path in rules if v == verdict], "key string")

    hosts = known.where(F.startswith("key", F.lit("host:"))).select(F.substring("key", 6, 1 << 30).alias("key"))
    bad_hosts = suspicious_hosts(hosts, blocked_words).select(F.concat(F.lit("host:"), "key").alias("key"))
    out = split
    for name, cascades, own in (
        ("__allow", build_cascades(listed("allow"), universe), keys),
        ("__block", build_cascades(listed("block"), universe), keys),
        ("__host", build_cascades(bad_hosts, universe), domains),
    ):
        out = with_membership(out, name, own, cascades)
    longest = F.array_max(F.transform(F.array_union("__allow", "__block"), lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))
    blocked = F.when(F.col("rule").isNull(), F.size("__host") > 0).otherwise(F.array_contains("__block", F.col("rule")))
    return (
        out.withColumn("rule", longest["rule"])
        .withColumn("verdict", F.when(blocked, "block").otherwise("allow"))
        .drop("__allow", "__block", "__host")
    )
