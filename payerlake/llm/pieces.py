"""SentencePiece encoding and decoding with sampled segmentations.

A text can be cut into a vocabulary's pieces in many ways.  Gumbel top-k
sampling draws k different ones without replacement: every segmentation's log
probability gets random Gumbel noise, and the k largest sums win.  They are
found by A-star search over the lattice of pieces: the backward weights of the
lattice give the exact best sum of any set of segmentations with a common
start, so only winning sets are ever opened.

The noise is seeded by the row's key, so a row always gets the same samples.
Texts are encoded whole.  A text is parted only between two characters that no
piece of the vocabulary holds side by side, so no segmentation is left out, and
equal parts of a block of texts share one lattice.  A character that the
vocabulary lacks is written as the pieces of its bytes, so decoding returns
every text exactly.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.work import text_or_empty
from payerlake.sources.tables import read_table

BLOCK_CHARS = 500_000  # text whose lattice is built and sampled at once; takes about 230 bytes a character if no word repeats
FACTOR = np.uint64(0x100000001B3)
PAIR_BITS = 20
# Steps between the counters that random numbers are mixed from: one for parts of a text, one for pieces of a part.
PART_STEP, PIECE_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)

SAMPLES = "sample int, ids array<int>, log_probability double, inclusion double"


def _pairs(codes: np.ndarray) -> np.ndarray:
    """Slot of every two neighbouring characters.  Pairs that share a slot only save a cut."""
    mixed = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    return mixed >> np.uint32(32 - PAIR_BITS)


def _slots(values: np.ndarray) -> np.ndarray:
    """Slot of each hash of a piece's characters."""
    return (values * PART_STEP) >> np.uint64(64 - PAIR_BITS)


class Vocabulary:
    """Pieces with their weights, looked up by a hash of their characters."""

    def __init__(self, model: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=model)
        size = processor.get_piece_size()
        scores = np.array([processor.get_score(i) for i in range(size)])
        if scores.min() < -1000:  # merge ranks: a piece's frequency falls with its rank
            scores = -np.log(2 - scores)
        self.size, self.floor = size, float(np.exp(scores.min()))
        self.bytes = [b""] * size
        self.byte_ids = np.zeros(256, np.int64)
        self.joined = np.zeros(1 << PAIR_BITS, bool)
        found: dict[int, list[tuple[int, int]]] = {}
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i)):
                text = piece.replace("▁", " ")
                self.bytes[i] = text.encode()
                value = 0
                for c in text:
                    value = (value * int(FACTOR) + ord(c) + 1) % (1 << 64)
                found.setdefault(len(text), []).append((value, i))
                self.joined[_pairs(np.frombuffer(text.encode("utf-32-le"), np.uint32))] = True
        self.by_length, self.known = {}, np.zeros(1 << PAIR_BITS, bool)
        for length, rows in found.items():
            rows.sort()
            ids = np.array([i for _, i in rows])
            values = np.array([value for value, _ in rows], np.uint64)
            self.by_length[length] = values, ids, np.exp(scores[ids])
            self.known[_slots(values)] = True

    def parts(self, texts: list[str]) -> list[list[str]]:
        """Each text cut wherever no piece can span the cut."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        cuts = np.append(~self.joined[_pairs(codes)], True)
        ends = np.cumsum([len(text) for text in texts])
        cuts[ends - 1] = True
        cuts = np.flatnonzero(cuts) + 1
        out = []
        for text, start, own in zip(texts, ends - [len(text) for text in texts],
                                    np.split(cuts, np.searchsorted(cuts, ends[:-1], side="right"))):
            stops = (own - start).tolist()
            out.append([text[a:b] for a, b in zip([0, *stops], stops)])
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded as ``ids``."""
        return b"".join(self.bytes[i] for i in ids).decode("utf-8", "replace")[1:]


class Lattice:
    """All segmentations of some units (parts of texts), with the probability of each step."""

    def __init__(self, units: list[str], vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.uint64)
        ends = np.repeat(np.cumsum(sizes), sizes)
        self.first = np.cumsum(sizes) - sizes  # where each unit starts
        places = active = np.arange(len(codes))
        value = np.zeros(len(codes), np.uint64)
        start, length, piece, weight = [], [], [], []
        for size in range(1, max(vocabulary.by_length) + 1):
            inside = active + size <= ends[active]
            active, value = active[inside], value[inside]
            if not active.size:
                break
            value = value * FACTOR + codes[active + size - 1] + np.uint64(1)
            if size in vocabulary.by_length:
                known, ids, weights = vocabulary.by_length[size]
                likely = np.flatnonzero(vocabulary.known[_slots(value)])  # rules out most strings at once
                at = np.minimum(np.searchsorted(known, value[likely]), len(known) - 1)
                hit = known[at] == value[likely]
                start.append(active[likely[hit]]), piece.append(ids[at[hit]]), weight.append(weights[at[hit]])
                length.append(np.full(int(hit.sum()), size))
            if size == 1:  # characters without a piece of their own stand for their bytes
                lacking = np.setdiff1d(places, start[0] if start else [], assume_unique=True)
                start.append(lacking), piece.append(vocabulary.size + codes[lacking].astype(np.int64))
                weight.append(np.full(lacking.size, vocabulary.floor)), length.append(np.ones(lacking.size, np.int64))
        # The longest step of each place comes first: it is mostly the likeliest, so most draws need one comparison.
        start, length, piece, weight = (np.concatenate(one[::-1]) for one in (start, length, piece, weight))
        order = np.argsort(start, kind="stable")
        start, length, self.piece, weight = start[order], length[order], piece[order], weight[order]
        self.steps = np.searchsorted(start, np.arange(len(codes) + 1))
        # Backward weights, from the last character of all units to their first, as logarithms.
        self.end = start + length
        stop = self.end == ends[start]
        weight, total = np.log(weight), np.zeros(len(codes) + 1)
        left = ends[start] - start
        for part in _equal_parts(left):
            weight[part] += np.where(stop[part], 0.0, total[self.end[part]])
            firsts = np.flatnonzero(np.diff(start[part], prepend=-1))
            total[start[part[firsts]]] = np.logaddexp.reduceat(weight[part], firsts)
        self.start, self.end = start, np.where(stop, -1, self.end)
        self.log = weight - total[start]
        self.chance = np.exp(self.log)
        # The chance of each step or one before it at its place; a place's last step takes what is left.
        self.upto = self.chance.copy()
        later = np.flatnonzero(np.diff(start, prepend=-1) == 0)
        for part in _equal_parts(later - self.steps[start[later]]):
            self.upto[later[part]] += self.upto[later[part] - 1]
        self.upto[self.steps[1:] - 1] = 2.0

    def draw(self, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random steps from each place to the end of its unit, in order, and the number of steps of each."""
        rows, taken, active = [], [], np.arange(len(at))
        counts = np.zeros(len(at), np.int64)
        while active.size:
            step, value = self.steps[at], _uniform(keys)
            later = np.flatnonzero(value >= self.upto[step])
            while later.size:
                step[later] += 1
                later = later[value[later] >= self.upto[step[later]]]
            rows.append(active), taken.append(step)
            counts[active] += 1
            at = self.end[step]
            going = np.flatnonzero(at >= 0)
            active, at, keys = active[going], at[going], keys[going] + PIECE_STEP
        out = np.zeros(int(counts.sum()), np.int64)
        places = np.cumsum(counts) - counts
        for turn, (active, step) in enumerate(zip(rows, taken)):
            out[places[active] + turn] = step
        return out, counts

    def ids(self, steps: np.ndarray) -> np.ndarray:
        """Piece ids of steps, characters without a piece written as bytes."""
        pieces = self.piece[steps]
        lacking = pieces >= self.vocabulary.size
        if lacking.any():
            codes = pieces[lacking] - self.vocabulary.size
            sizes = np.ones(len(pieces), np.int64)
            sizes[lacking] += (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
            written = codes.astype(np.uint32).tobytes().decode("utf-32-le").encode()
            pieces = np.repeat(pieces, sizes)
            pieces[np.repeat(lacking, sizes)] = self.vocabulary.byte_ids[np.frombuffer(written, np.uint8)]
        return pieces.astype(np.int32)


def _equal_parts(values: np.ndarray) -> list[np.ndarray]:
    """Places of each value, smallest value first."""
    if values.max(initial=0) < 1 << 16:
        values = values.astype(np.uint16)  # sorted by digits, in linear time
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """A random number from 0 to below 1 for every counter."""
    mixed = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def _below(mass: np.ndarray, bound: float, noise: np.random.Generator) -> np.ndarray:
    """Gumbel noise at each log ``mass``, given that it is at most ``bound``."""
    free = mass - np.log(-np.log(noise.random(len(mass)) + 1e-300) + 1e-300)
    return -np.logaddexp(-bound, -free)


class Search:
    """The samples of one text so far, and the sets of segmentations that may hold the next one."""

    def __init__(self, lattice: Lattice, units: np.ndarray, seed: int):
        self.lattice, self.starts = lattice, lattice.first[units]
        self.noise = np.random.Generator(np.random.PCG64(seed))
        # A set: its best sum, a tie-break, the steps all begin with, and steps not to take next.
        self.queue = [(float(np.log(-np.log(self.noise.random()))), 0, np.zeros(0, np.int64), ())]
        self.made, self.samples = 1, []

    def open(self) -> tuple[np.ndarray, int]:
        """Take the set with the best sum; returns the places from which its winner is still to be drawn, and a seed."""
        lattice = self.lattice
        bound, _, head, banned = heapq.heappop(self.queue)
        kept = len(head)
        if banned:  # take another step from the place of the banned ones
            place = lattice.start[banned[0]]
            steps = np.arange(lattice.steps[place], lattice.steps[place + 1])
            steps = steps[~np.isin(steps, banned)]
            odds = np.cumsum(lattice.chance[steps])
            step = steps[min(np.searchsorted(odds, self.noise.random() * odds[-1]), len(steps) - 1)]
            head = np.append(head, step)
        rest = self.starts[int((lattice.end[head] < 0).sum()):]
        if head.size and lattice.end[head[-1]] >= 0:
            rest = np.append(lattice.end[head[-1]], rest[1:])
        self.current = -bound, kept, head, banned
        return rest, int(self.noise.integers(1 << 63))

    def close(self, drawn: np.ndarray, wanted: int) -> None:
        """Add the winner of the opened set, and part the others by the first step in which they differ."""
        lattice = self.lattice
        bound, kept, head, banned = self.current
        steps = np.concatenate([head, drawn])
        logs = lattice.log[steps]
        self.samples.append((steps, float(logs.sum())))
        before = np.cumsum(logs) - logs
        # Sets that are less likely than 1 in 10 to the power of 26 are beyond what the noise resolves.
        before = before[:max(kept + 1, int(np.searchsorted(-before, 60.0)))]
        others = 1 - lattice.chance[steps[:len(before)]]
        if banned:
            others[kept] -= lattice.chance[list(banned)].sum()
        open_steps = kept + np.flatnonzero(others[kept:] > 1e-12)
        sums = _below(before[open_steps] + np.log(others[open_steps]), bound, self.noise)
        for at in np.argsort(-sums)[:wanted - len(self.samples) + 1]:
            place = open_steps[at]
            heapq.heappush(self.queue, (-float(sums[at]), self.made, steps[:place],
                                        (*(banned if place == kept else ()), int(steps[place]))))
            self.made += 1

    def found(self) -> list[tuple]:
        """Steps, log probability and inclusion probability of each sample, largest sum first."""
        limit = -self.queue[0][0] if self.queue else -np.inf
        return [(steps, log, float(-np.expm1(-np.exp(min(700.0, log - limit))))) for steps, log in self.samples]


def sample_segmentations(lattice: Lattice, texts: list[np.ndarray], count: int, seeds: list[int]) -> list[list[tuple]]:
    """Up to ``count`` different segmentations of each text, given as its units, with a seed for each.

    The next samples of all texts are drawn together.  Returns steps, log
    probability and inclusion probability of each, largest sum first.  A text
    with fewer segmentations gives all it has, and their inclusion is 1.
    """
    searches = [Search(lattice, units, seed) for units, seed in zip(texts, seeds)]
    for _ in range(count):
        active = [search for search in searches if search.queue]
        if not active:
            break
        places, seeds = zip(*[search.open() for search in active])
        sizes = np.array([len(rest) for rest in places])
        ends = np.cumsum(sizes)
        number = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
        keys = np.repeat(np.array(seeds, np.uint64), sizes) + number.astype(np.uint64) * PART_STEP
        steps, counts = lattice.draw(np.concatenate(places), keys)
        bounds = np.append(0, np.cumsum(counts))
        for search, start, end in zip(active, bounds[ends - sizes], bounds[ends]):
            search.close(steps[start:end], count)
    return [search.found() for search in searches]


def encode_samples(docs: DataFrame, model: str, count: int = 2) -> DataFrame:
    """``count`` different segmentations of every row's text.

    ``docs`` needs ``doc_id`` and ``text``; null texts count as empty.
    Returns ``doc_id``, ``sample`` (from 0), ``ids``, ``log_probability`` and
    ``inclusion``, the probability of being among the samples.  Rows with the
    same ``doc_id`` and text get the same samples.  An empty text has one
    segmentation: the space that every text is given in front.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))
    key = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in _blocks(zip(batch["doc_id"], batch["text"])):
                yield encode_block(block, shared.value, count)

    rows = docs.select("doc_id", text_or_empty().alias("text"))
    return rows.mapInPandas(encode, f"doc_id {key}, {SAMPLES}")


def _blocks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """The (key, text) rows in blocks, each closed by the text that brings it to ``BLOCK_CHARS``."""
    block, chars = [], 0
    for row in rows:
        block.append(row)
        chars += len(row[1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def encode_block(rows: list[tuple], vocabulary: Vocabulary, count: int) -> pd.DataFrame:
    """The samples of some (key, text) rows, whose lattices share their equal parts."""
    known: dict[str, int] = {}
    texts = [np.array([known.setdefault(unit, len(known)) for unit in units])
             for units in vocabulary.parts([" " + text for _, text in rows])]
    lattice = Lattice(list(known), vocabulary)
    samples = sample_segmentations(lattice, texts, count, [crc32(str(key).encode()) for key, _ in rows])
    out = [(key, number, lattice.ids(steps), log, inclusion)
           for (key, _), found in zip(rows, samples) for number, (steps, log, inclusion) in enumerate(found)]
    return pd.DataFrame(out, columns=["doc_id", "sample", "ids", "log_probability", "inclusion"])


def decode_samples(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to every row of ``encoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model))

    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda one: None if one is None else shared.value.decode(one))

    return encoded.withColumn("text", F.pandas_udf(decode, "string")("ids"))


def default_model() -> str:
    """The piece model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every row of ``documents``."""
    return encode_samples(read_table(spark, folder, "documents"), default_model())
