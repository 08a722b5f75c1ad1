"""URL filters: allow and block rules looked up in Bloom filter cascades.

A Bloom filter of the listed keys also lets through a few other keys.  When
every key the corpus can ask for is known, the keys wrongly let through can be
found and encoded in a second filter, the listed keys that this one wrongly
holds in a third, and so on until none is left.  The levels together answer
exactly for every key of the corpus, in an expression that needs no join.

The size of a cascade follows the number of listed keys, with about 1.5 more
bits a key when the corpus doubles; the listed keys are limited and counted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.work import written
from payerlake.sources.tables import read_table

# Keys one cascade may list: its filters travel with the query's plan.
MAX_LISTED = 200_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Level(NamedTuple):
    """One Bloom filter: its words of 64 bits as text, its size, hash functions and seed."""

    words: str
    bits: int
    hashes: int
    seed: int

    def may_hold(self, key: Column) -> Column:
        # Spark folds the split text into one constant array.
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        held = F.lit(True)
        for place in _places(key, self.bits, self.hashes, self.seed):
            held = held & (F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return held


def _places(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def _level(keys: DataFrame, count: int, wrong: float, seed: int) -> Level:
    """Bloom filter of ``count`` keys that lets through other keys at the rate ``wrong``."""
    bits = 64 * math.ceil(max(64.0, -count * math.log(wrong) / math.log(2) ** 2) / 64)
    hashes = max(1, round(-math.log2(wrong)))
    place = F.explode(F.array(*_places(F.col("key"), bits, hashes, seed)))
    rows = (keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("value")).collect())
    words = {row["word"]: row["value"] for row in rows}
    return Level(",".join(str(words.get(i, 0)) for i in range(bits // 64)), bits, hashes, seed)


class FilterCascade(NamedTuple):
    """Exact membership of listed keys among the keys of one corpus."""

    levels: tuple[Level, ...]

    def holds(self, key: Column) -> Column:
        """True for listed keys, false for every other key of the corpus and for null."""
        found = F.lit(len(self.levels) % 2 == 1)
        for number in reversed(range(len(self.levels))):
            found = F.when(self.levels[number].may_hold(key), found).otherwise(F.lit(number % 2 == 1))
        return F.coalesce(key.isNotNull() & found, F.lit(False))


def build_cascade(listed: DataFrame, corpus: DataFrame) -> FilterCascade:
    """Cascade that tells the ``listed`` keys from all others in ``corpus``.

    Both have the column ``key``; nulls and repeated keys are ignored.  Raises
    when more than ``MAX_LISTED`` keys are listed.
    """
    listed = listed.select("key").where(F.col("key").isNotNull()).distinct()
    count = listed.limit(MAX_LISTED + 1).count()
    if count > MAX_LISTED:
        raise ValueError(f"more than {MAX_LISTED} keys are listed")
    if not count:
        return FilterCascade(())
    universe = corpus.select("key").where(F.col("key").isNotNull())
    total = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [_level(listed, count, min(0.5, count / (math.sqrt(2) * max(total, 1))), 0)]
    others = universe.join(F.broadcast(listed), "key", "left_anti")
    inside = listed
    while True:
        wrong = written(others.where(levels[-1].may_hold(F.col("key"))).distinct(), "cascade")
        count = wrong.count()
        if not count:
            return FilterCascade(tuple(levels))
        levels.append(_level(wrong, count, 0.5, len(levels)))
        inside, others = wrong, inside


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, below a path that starts with ``/``."""

    host: str
    path: str
    allow: bool


RULES = (
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty without ``://``."""
    rest = F.when(F.locate("://", "url") > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, UPPER.lower()),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def rule_keys(rules: Sequence[Rule]) -> Column:
    """Every text ``host + path`` by which a rule could fit a url, longest first."""
    labels = max(rule.host.count(".") + 1 for rule in rules)
    lengths = sorted({len(rule.path) for rule in rules})
    parts = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    paths = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]),
                     lambda path: path.isNotNull())
    keys = F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))))
    return F.reverse(F.array_sort(F.transform(keys, lambda key: F.struct(F.length(key).alias("n"), key.alias("key")))))["key"]


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    ``pages`` needs ``page_id`` and ``url``; one row comes back for each.  The
    longest fitting rule gives the verdict; a url that no rule fits is
    allowed, with ``rule`` null.
    """
    urls = with_host_and_path(pages.select("page_id", "url"))
    if not rules:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    corpus = urls.select("host", "path").distinct().select(F.explode(rule_keys(rules)).alias("key"))
    keys_of = lambda chosen: (pages.sparkSession.range(1).select(F.explode(
        F.split(F.lit("\n".join(rule.host + rule.path for rule in chosen)), "\n")).alias("key"))
        .where(F.col("key") != ""))
    listed = build_cascade(keys_of(rules), corpus)
    blocked = build_cascade(keys_of([rule for rule in rules if not rule.allow]), corpus)
    return (urls.withColumn("rule", F.get(F.filter(rule_keys(rules), listed.holds), F.lit(0)))
            .select("page_id", "host", "path", "rule",
                    F.when(blocked.holds(F.col("rule")), "block").otherwise("allow").alias("verdict")))


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every row of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"))
