"""Near duplicates by Order MinHash, verified by banded alignment.

A text's five-word shingles are labelled with their occurrence number.  Each
sketch takes the five labelled shingles that come first under its own random
order and joins them in the order of the text, so two texts share a sketch
when they have the same shingles in the same sequence, as copies with few
edits do.  Texts that share a sketch are candidates.  Very short texts also get
a sketch of all their shingles and of all but each one, as similar ones differ
by one shingle at most.

Equal texts are one node from the start.  Within a group of texts with the
same sketch not all pairs are formed: every member is compared with a leader,
the member that shares most sketches with others and so resembles most of
them.  Members that stay apart from their leader are held against all others
of the group in blocks: a pair is ruled out when the texts have too few
shingles in common in any order, and aligned otherwise, unless other links
join it already.  Texts are linked when the longest common subsequence of
their shingles is at least 0.8 of all their shingles; it is looked for in the
band of positions that this similarity leaves possible.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.work import remove_written, spaced, tables_written, text_or_empty, written
from payerlake.operators.components import connected_components
from payerlake.sources.tables import read_table

SHINGLE = 5  # words
SIMILARITY = 0.8
SKETCHES = 24
PICKED = 5  # shingles in a sketch: texts of similarity 0.8 share at least one of the sketches in 99.99 % of cases

BLOCK = 1 << 18  # shingles of the texts that are held against others at once

_ODD = np.random.default_rng(11).integers(1, 1 << 63, SKETCHES + SHINGLE, dtype=np.uint64) | np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's five-word shingles; a shorter text is one shingle, one without words has none.

    Letters of scripts without spaces, such as Chinese, count as words.
    """
    words = np.fromiter(map(crc32, spaced(text.lower()).encode("utf-8", "replace").split()), np.uint64)
    if not words.size:
        return words
    if words.size < SHINGLE:
        words = np.pad(words, (0, SHINGLE - words.size))
    count = words.size - SHINGLE + 1
    return _mix(sum(words[at:at + count] * _ODD[SKETCHES + at] for at in range(SHINGLE)))


def _occurrences(found: np.ndarray) -> np.ndarray:
    """How often each shingle of a text stood in it before."""
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    place = np.arange(found.size)
    starts = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], place, 0))
    occurrence = np.empty(found.size, np.uint64)
    occurrence[order] = place - starts
    return occurrence


def sketches(found: np.ndarray) -> np.ndarray:
    """One number for each sketch of a text's shingles; none for a text without words."""
    if not found.size:
        return found.astype(np.int64)
    labelled = _mix(found + _occurrences(found) * np.uint64(0xD1B54A32D192ED03))
    picked = min(PICKED, found.size)
    first = np.empty((SKETCHES, picked), np.int64)
    at_once = max(1, 2_000_000 // found.size)  # bounds the memory of very long texts
    for start in range(0, SKETCHES, at_once):
        ranks = ((labelled * _ODD[start:min(start + at_once, SKETCHES), None]) >> np.uint64(32)).astype(np.uint32)
        first[start:start + at_once] = np.argpartition(ranks, picked - 1, axis=1)[:, :picked]
    first.sort(axis=1)
    out = np.arange(SKETCHES, dtype=np.uint64)
    for column in range(picked):
        out = _mix(out + labelled[first[:, column]])
    if PICKED - 1 <= found.size <= PICKED + 1:
        out = np.concatenate([out, _short_sketches(found)])
    return out.view(np.int64)


def _short_sketches(found: np.ndarray) -> np.ndarray:
    """Sketches that a text of few shingles shares with any text that has one more or one less."""
    parts = [found] if found.size <= PICKED else []
    if found.size >= PICKED:
        parts += [np.delete(found, at) for at in range(found.size)]
    out = []
    for part in parts:
        value = np.full(1, SKETCHES, np.uint64)
        for shingle in part:
            value = _mix(value + shingle)
        out.append(value)
    return np.unique(np.concatenate(out))


def _least_common(total: int | np.ndarray, least: float = SIMILARITY) -> int | np.ndarray:
    """Shingles that two texts with ``total`` shingles together must have in common to be similar."""
    return np.ceil(least * total / (1 + least) - 1e-9).astype(int)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of two shingle sequences that stands in both in the same order; 0 below ``least``."""
    total = len(a) + len(b)
    need = int(_least_common(total, least))
    if min(len(a), len(b)) < need or not total:
        return 0.0
    same = a[:len(b)] == b[:len(a)]
    head = len(same) if same.all() else int(same.argmin())
    a, b = a[head:], b[head:]
    size = min(len(a), len(b))
    same = a[len(a) - size:][::-1] == b[len(b) - size:][::-1]
    tail = size if same.all() else int(same.argmin())
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    matched = head + tail
    if matched + min(len(a), len(b)) < need:
        return 0.0
    if len(a) and len(b):
        values, counts = np.unique(a, return_counts=True)
        others, other_counts = np.unique(b, return_counts=True)
        _, left, right = np.intersect1d(values, others, assume_unique=True, return_indices=True)
        if matched + np.minimum(counts[left], other_counts[right]).sum() < need:
            return 0.0
        matched += _common(a.tolist(), b.tolist(), total - 2 * need)
    return matched / (total - matched) if matched >= need else 0.0


def _common(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence whose positions differ by ``band`` at most."""
    places = defaultdict(list)
    for at in range(len(b) - 1, -1, -1):
        places[b[at]].append(at)
    ends: list[int] = []  # ends[n]: smallest end in b of a common subsequence of n + 1 members
    for at, value in enumerate(a):
        for place in places.get(value, ()):
            if abs(place - at) <= band:
                slot = bisect_left(ends, place)
                ends[slot:slot + 1] = [place]
    return len(ends)


def _sketch_batch(texts: pd.Series) -> pd.DataFrame:
    found = [shingles(text) for text in texts]
    return pd.DataFrame({"size": [len(one) for one in found], "sketches": [sketches(one) for one in found],
                         "shingles": [(one >> np.uint64(32)).astype(np.uint32).tobytes() for one in found]})


def _similar_batch(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([aligned_similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) > 0
                      for a, b in zip(left, right)], dtype=bool)


def _text_node(text: Column) -> Column:
    return F.unhex(F.md5(text))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of every row of ``docs`` (``doc_id`` and ``text``).

    Returns ``doc_id``, ``class_id``, the smallest ``doc_id`` of the texts
    linked to this one directly or through others, and ``class_size`` in rows.
    Equal texts are always one class; null and empty texts are equal.  An
    empty table gives an empty result.
    """
    rows = labelled_texts(docs)
    classes = rows.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return rows.join(classes, "component").select("doc_id", "class_id", "class_size")


def labelled_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, text hash (``node``) and ``component`` of every row of ``docs``; similar texts share a component."""
    spark = docs.sparkSession
    earlier = tables_written()
    sketch = F.pandas_udf(_sketch_batch, "size int, sketches array<long>, shingles binary")
    texts = written(docs.select("doc_id", text_or_empty().alias("text"))
                    .select("doc_id", _text_node(F.col("text")).alias("node"), sketch("text").alias("s"))
                    .select("doc_id", "node", "s.*"), "sketches")
    members = _shared_sketches(texts)
    leaders = written(members.groupBy("sketch").agg(F.max(F.struct("weight", "node", "size")).alias("leader")), "leaders")
    led = written(_comparable(members.join(leaders, "sketch").select(
        "node", "size", F.col("leader.node").alias("other"), F.col("leader.size").alias("other_size")))
        .groupBy("node", "other").agg(F.count(F.lit(1)).alias("common")), "led")
    # A text is compared with one leader first, the one it shares most sketches with.
    nearest = led.groupBy("node").agg(F.max_by("other", F.struct("common", "other")).alias("nearest"))
    leading = leaders.select("leader.node").distinct().withColumn("leads", F.lit(True))
    shared = members.select("node").distinct().join(nearest, "node", "left").join(leading, "node", "left")
    # Only texts that share a sketch are compared.  The join is the same at every size.
    compared = written(texts.drop("doc_id", "size", "sketches").join(shared.hint("merge"), "node").dropDuplicates(["node"]), "compared")
    links = written(_aligned(compared.where("nearest is not null").select("node", F.col("nearest").alias("other"), "shingles"),
                             compared.where("leads")), "links")
    # The other leaders matter only to texts that are not linked to them yet.
    labels = written(_labels(links), "labels")
    rest = _apart(led.join(nearest.withColumnRenamed("nearest", "other"), ["node", "other"], "left_anti"), labels)
    links = links.unionByName(written(_verified(rest, compared), "more-links"))
    labels = _labels(links.unionByName(written(_linked_in_blocks(members, leaders, _labels(links), compared), "last-links")))
    rows = texts.select("doc_id", "node")
    rows = written(rows.join(labels, "node", "left")
                   .select("doc_id", "node", F.coalesce("component", "node").alias("component")), "labelled")
    remove_written(spark, [table for table in tables_written()[:-1] if table not in earlier])
    return rows


def _shared_sketches(texts: DataFrame) -> DataFrame:
    """Members of every group of different texts with the same sketch.

    ``weight`` is how many texts a member meets in all its groups together.
    """
    nodes = texts.groupBy("node").agg(F.first("size").alias("size"), F.first("sketches").alias("sketches"))
    entries = written(nodes.select("node", "size", F.explode("sketches").alias("sketch")), "entries")
    groups = entries.groupBy("sketch").count().where("count > 1")
    shared = written(entries.join(groups, "sketch"), "shared")
    weights = shared.groupBy("node").agg(F.sum("count").alias("weight"))
    return written(shared.drop("count").join(weights, "node"), "members")


def _comparable(pairs: DataFrame) -> DataFrame:
    """The pairs of different texts whose sizes allow them to be similar."""
    least, most = F.least("size", "other_size"), F.greatest("size", "other_size")
    return pairs.where((F.col("node") != F.col("other")) & (least >= SIMILARITY * most))


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (``node``, ``other``) that ``labels`` does not put in one component."""
    own, others = labels.withColumnRenamed("component", "own"), labels.select(F.col("node").alias("other"), "component")
    return (pairs.select("node", "other").join(own, "node", "left").join(others, "other", "left")
            .where(F.coalesce("own", "node") != F.coalesce("component", "other")).select("node", "other"))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``node``, ``other``) whose shingles align."""
    return _aligned(pairs.join(texts.select("node", "shingles"), "node"), texts)


def _aligned(asked: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of ``asked``, which hold the shingles of ``node``, that align with those of ``other``."""
    others = texts.select(F.col("node").alias("other"), F.col("shingles").alias("other_shingles"))
    similar = F.pandas_udf(_similar_batch, "boolean")
    return asked.join(others, "other").where(similar("shingles", "other_shingles")).select("node", "other")


def _labels(links: DataFrame) -> DataFrame:
    """``component`` of every linked ``node``."""
    ends = links.select("node", F.col("other").alias("attr"))
    return connected_components(ends.unionByName(ends.select(F.col("attr").alias("node"), "attr").distinct()))


def _linked_in_blocks(members: DataFrame, leaders: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Links of texts still apart from their group's leader, which are held against all others of the group."""
    own = written(members.select("sketch", "node", "size").join(labels, "node", "left")
                  .withColumn("component", F.coalesce("component", "node")), "own")
    led = leaders.select("sketch", F.col("leader.node").alias("node")).join(own, ["sketch", "node"])
    apart = (own.join(led.select("sketch", F.col("node").alias("leader"), F.col("component").alias("main")), "sketch")
             .where(F.col("node") != F.col("leader"))
             .withColumn("apart", F.col("component") != F.col("main")))
    asked = F.sum(F.when(F.col("apart"), F.col("size")).otherwise(0).cast("long"))
    open_groups = (apart.groupBy("sketch").agg(F.count(F.lit(1)).alias("count"), F.sum("size").alias("all"), asked.alias("open"))
                   .where("open > 0 and count > 1")
                   .select("sketch", (F.col("all") <= BLOCK).alias("small"),
                           F.ceil(F.col("open") / BLOCK).cast("int").alias("asking"),
                           F.ceil((F.col("all") - F.col("open")) / BLOCK).cast("int").alias("rest")))
    # Texts that are apart fill the first blocks of a large group.  Each of these meets itself and every later block.
    place, asking = F.xxhash64("node"), F.col("asking")
    block = (F.when(F.col("small"), 0).when(F.col("apart"), F.pmod(place, asking))
             .otherwise(asking + F.pmod(place, F.greatest("rest", F.lit(1))))).cast("int")
    last = F.when(F.col("small"), 0).when(F.col("apart"), asking + F.col("rest") - 1).otherwise(asking - 1)
    met = written(apart.join(open_groups, "sketch").withColumn("block", block)
                  .withColumn("met", F.explode(F.sequence(F.lit(0), last)))
                  .select("sketch", "node", "component", F.least("block", "met").alias("first"),
                          F.greatest("block", "met").alias("second"),
                          (F.col("apart") & (F.col("block") <= F.col("met"))).alias("asks")), "met")
    row = F.struct("node", "component", "asks", "shingles")
    return (met.join(texts.select("node", "shingles"), "node")
            .groupBy("sketch", "first", "second").agg(F.collect_list(row).alias("texts"))
            .select((F.col("first") == F.col("second")).alias("within"), "texts")
            .mapInPandas(_link_batches, "node binary, other binary"))


def _link_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([link for texts, within in zip(batch["texts"], batch["within"]) for link in _links(texts, within)],
                           columns=["node", "other"])


def _links(texts: list[dict], within: bool) -> Iterator[tuple[bytes, bytes]]:
    """Links that join all similar texts of different components.

    The asking texts are held against all others, and with ``within`` against each other.
    """
    texts = sorted(texts, key=lambda one: not one["asks"])
    asking = sum(bool(one["asks"]) for one in texts)
    shingles = [np.frombuffer(one["shingles"], np.uint32) for one in texts]
    sizes = np.array([len(one) for one in shingles])
    starts = np.cumsum(sizes) - sizes
    labelled = [one.astype(np.uint64) << np.uint64(32) | _occurrences(one) for one in shingles]
    codes = np.unique(np.concatenate(labelled), return_inverse=True)[1]
    numbers: dict[bytes, int] = {}
    component = np.array([numbers.setdefault(bytes(one["component"]), len(numbers)) for one in texts])
    present = np.zeros(len(codes), bool)
    for at in range(asking):
        first = at + 1 if within else asking
        need = _least_common(sizes[at] + sizes[first:])
        possible = (component[first:] != component[at]) & (np.minimum(sizes[at], sizes[first:]) >= need)
        if not possible.any():
            continue
        own = codes[starts[at]:starts[at] + sizes[at]]
        present[own] = True
        common = np.add.reduceat(present[codes[starts[first]:]], starts[first:] - starts[first], dtype=np.int64)
        present[own] = False
        possible = np.flatnonzero(possible & (common >= need))
        for other in first + possible[np.argsort(-common[possible], kind="stable")]:
            if component[other] != component[at] and aligned_similarity(shingles[at], shingles[other]) > 0:
                component[component == component[other]] = component[at]
                yield texts[at]["node"], texts[other]["node"]


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class: that with the smallest ``doc_id``, a missing id being smaller than any.

    Rows are told apart by id and text together, so of different texts with
    one id only the duplicates go, and of equal rows one stays.
    """
    # One key for id and text, so that the join and the search for equal rows share one shuffle of the texts.
    key = F.unhex(F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.hex("node")))).alias("key")
    kept = (labelled_texts(docs).groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first"))
            .select("first.*").select(key))
    rows = (docs.select(F.struct("*").alias("row"), "doc_id", _text_node(text_or_empty()).alias("node"))
            .select("row", key))
    return rows.join(kept.hint("merge"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def duplicate_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return duplicate_classes(read_table(spark, folder, "documents"))
