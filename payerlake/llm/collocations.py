"""Phrase collocations: word pairs and triples that stand together more often than their parts explain.

The counts are stripes: each prefix of two words keys a counter of the words
that follow it, and the empty prefix one of all words.  Tasks count their
texts, cut the stripes into shards by a hash of the prefix, and every shard is
merged element by element.  The merged stripes hold all that a score needs: an
entry is the count of a triple, a stripe's sum that of its prefix, and its
largest entry the longer phrase that may make the prefix superfluous.

A task combines equal phrases before the shuffle, so a hot phrase is one entry
per task.  A shard that outgrows a task's memory is passed on in parts, which
Spark then adds up.
"""

from __future__ import annotations

import marshal
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payerlake.llm.work import text_or_empty, written
from payerlake.sources.tables import read_table

# Different phrases that a task counts, or a shard merges, before it passes them on.
MAX_COUNTED = 500_000
MAX_MERGED = 4_000_000

# Text per shard, and the most shards; beyond that, shards grow.
SHARD_BYTES = 4 << 20
MAX_SHARDS = 50_000

BLOCK_BYTES = 1 << 20  # a long text is counted in blocks of about this size
RANK_SLICES = 64

END = b"\n"  # stands for the end of a piece; no word holds it

# Lower-cases A-Z, ends a piece at . , ; : ! ? and line breaks, and makes tabs spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\x0d\t",
                         b"abcdefghijklmnopqrstuvwxyz" + END * 9 + b" ")


def word_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in lists that end between pieces, each piece followed by two ``END``."""
    plain = text.translate(_PLAIN)
    start = 0
    while start < len(plain):
        stop = plain.find(END, start + size)
        stop = len(plain) if stop < 0 else stop
        block = plain[start:stop].replace(END, b" \n \n ")
        yield [*filter(None, block.split(b" ")), END, END]
        start = stop


def _sharded(words: dict[str, Counter], triples: dict[str, Counter], shards: int) -> Iterator[tuple[int, bytes]]:
    """The counts as stripes, packed per shard."""
    packed: dict = defaultdict(lambda: defaultdict(dict))
    for lang, counter in words.items():
        del counter[END]
        for word, count in counter.items():
            packed[zlib.crc32(word) % shards][lang].setdefault(b"", {})[word] = count
    for lang, counter in triples.items():
        stripes: dict[bytes, dict] = defaultdict(dict)
        for (first, second, third), count in counter.items():
            if first != END and second != END:
                stripes[first + b" " + second][third] = count
        for prefix, stripe in stripes.items():
            packed[zlib.crc32(prefix) % shards][lang][prefix] = stripe
    for shard, langs in packed.items():
        yield shard, zlib.compress(marshal.dumps({lang: dict(stripes) for lang, stripes in langs.items()}), 1)


def _count_texts(batches: Iterable[pa.RecordBatch], shards: int, most: int) -> Iterator[pa.RecordBatch]:
    words: dict[str, Counter] = defaultdict(Counter)
    triples: dict[str, Counter] = defaultdict(Counter)

    def flush() -> pa.RecordBatch:
        numbers, packed = zip(*_sharded(words, triples, shards))
        words.clear()
        triples.clear()
        return pa.record_batch([pa.array(numbers, pa.int32()), pa.array(packed, pa.binary())], ["shard", "stripes"])

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            for block in word_blocks(text.as_py()):
                words[lang].update(block)
                triples[lang].update(zip(block, block[1:], block[2:]))
            if sum(map(len, triples.values())) > most:
                yield flush()
    if words:
        yield flush()


def _entries(merged: dict[str, dict], least: int) -> Iterator[tuple]:
    """Stripe entries as (lang, first, second, third, count); those below ``least`` are summed up per stripe."""
    for lang, stripes in merged.items():
        for prefix, stripe in stripes.items():
            total = sum(stripe.values())
            if prefix and total < least:
                continue
            first, second = prefix.split(b" ") if prefix else (None, None)
            rest = total
            for word, count in stripe.items():
                if count >= least and word != END:
                    yield (lang, first, second, word, count) if prefix else (lang, word, None, None, count)
                    rest -= count
            if rest:
                yield lang, first, second, None, rest


def _merge_shard(batches: Iterable[pa.RecordBatch], least: int, most: int) -> Iterator[pa.RecordBatch]:
    names = ["lang", "first", "second", "third", "count"]
    types = [pa.string(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
    merged: dict[str, dict] = {}
    size = 0

    def flush(threshold: int) -> Iterator[pa.RecordBatch]:
        rows = list(_entries(merged, threshold))
        if rows:
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)
        merged.clear()

    for batch in batches:
        for packed in batch["stripes"]:
            for lang, stripes in marshal.loads(zlib.decompress(packed.as_py())).items():
                known = merged.setdefault(lang, {})
                for prefix, stripe in stripes.items():
                    own = known.setdefault(prefix, {})
                    size -= len(own)
                    if own:
                        for word, count in stripe.items():
                            own[word] = own.get(word, 0) + count
                    else:
                        own = known[prefix] = stripe
                    size += len(own)
            if size > most:
                # Other parts of these stripes may follow, so every entry is kept.
                least, size = 1, 0
                yield from flush(least)
    yield from flush(least)


def merged_stripes(docs: DataFrame, least: int) -> DataFrame:
    """Counts per ``lang`` of words (``first``), and of what follows each pair ``first second`` (``third``).

    Counts below ``least`` are summed up in a row without the last word, so that sums stay whole.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = min(MAX_SHARDS, 1 + size // SHARD_BYTES)
    counting, merging = MAX_COUNTED, MAX_MERGED
    counted = texts.mapInArrow(lambda batches: _count_texts(batches, shards, counting), "shard int, stripes binary")
    entries = (counted.repartitionById(shards, "shard")
               .mapInArrow(lambda batches: _merge_shard(batches, least, merging),
                           "lang string, first binary, second binary, third binary, count long"))
    word = ["first", "second", "third"]
    return (written(entries.withColumns({name: F.col(name).cast("string") for name in word}), "stripes")
            .groupBy("lang", *word).agg(F.sum("count").alias("count")))


def _score(both: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * both² / (left * right)), in whole numbers of up to 38 digits."""
    exact = [c.cast("decimal(18,0)") for c in (both, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact[0] * exact[0], exact[1] * exact[2])


def find_collocations(docs: DataFrame, least: int = 10, covered: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two and three words in each language of ``docs`` (``text`` and ``lang``).

    A phrase counts from ``least`` occurrences on.  It is scored by the cut
    that explains it best: ``a`` occurrences of the whole, ``l`` and ``r`` of
    the two parts, and ``n`` words in the language.  A pair is left out when a
    triple around it has ``covered`` percent of its occurrences.  Null texts
    count as empty and a null language as ``und``; repeated rows count each
    time; without any text there are no rows.  Other columns are ignored.
    """
    counts = merged_stripes(docs, least).checkpoint()
    words = counts.where("second is null")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    words = words.where(F.col("first").isNotNull() & (F.col("count") >= least)).select("lang", "first", "count")
    triples = counts.where(F.col("third").isNotNull() & (F.col("count") >= least))
    pairs = (counts.where("second is not null").groupBy("lang", "first", "second")
             .agg(F.sum("count").alias("a"),
                  F.max(F.when(F.col("third").isNotNull() & (F.col("count") >= least), F.col("count"))).alias("longer"))
             .where(F.col("a") >= least))

    def named(table: DataFrame, count: str, *keys: str) -> DataFrame:
        return table.toDF("lang", *keys, count)

    pair_counts = pairs.select("lang", "first", "second", "a")
    before = triples.groupBy("lang", "second", "third").agg(F.max("count"))
    two = (pairs.join(named(before, "longer_before", "first", "second"), ["lang", "first", "second"], "left")
           .where(100 * F.greatest(F.coalesce("longer", F.lit(0)), F.coalesce("longer_before", F.lit(0)))
                  < covered * F.col("a"))
           .join(named(words, "l", "first"), ["lang", "first"]).join(named(words, "r", "second"), ["lang", "second"])
           .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r",
                   _score(F.col("a"), F.col("l"), F.col("r")).alias("score")))
    cuts = [F.struct(_score(F.col("count"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"),
                     F.col(left).alias("l"), F.col(right).alias("r"))
            for k, (left, right) in enumerate([("l1", "r1"), ("l2", "r2")], 1)]
    three = (triples.join(named(words, "l1", "first"), ["lang", "first"])
             .join(named(pair_counts, "r1", "second", "third"), ["lang", "second", "third"])
             .join(named(pair_counts, "l2", "first", "second"), ["lang", "first", "second"])
             .join(named(words, "r2", "third"), ["lang", "third"])
             .withColumn("cut", F.least(*cuts))
             .select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), F.col("count").alias("a"),
                     "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    sliced = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_SLICES))).orderBy(*order)
    return (two.unionByName(three)
            # The best of each slice first, so that no task ranks all phrases of a language.
            .withColumn("rank", F.row_number().over(sliced)).where(F.col("rank") <= best)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= best)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def find_collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language of ``documents``."""
    return find_collocations(read_table(spark, folder, "documents"))
