"""Secret scans: passwords, keys and tokens in texts, by known forms and a conditional random field.

Three known forms are matched as they are.  A linear-chain conditional random
field then tags every token of a text as begin of a secret, inside one, or
outside, from the token's shape, the words around it and features of the whole
text, and the best chain of tags is decoded by Viterbi.  It finds secrets
that have no known form.

The field is trained on a bounded number of passages: those around known
forms, and passages into which made-up secrets are set.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.work import text_or_empty, written
from payerlake.sources.tables import read_table

# The known forms: the keyword's letters count in either case; a span is the whole match.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

# Passages the field is trained on, picked by a hash of their document's id: half with a known form, half without.
MAX_PASSAGES = 3000
PASSAGE = 40  # tokens in a passage

TOKEN = re.compile(r"[\w+/-]+={0,2}|[^\w\s]")
OUT, BEGIN, INSIDE = range(3)
BEFORE = 3  # neighbouring tokens that count: so many before, and one after
PLACES = BEFORE + 2
RARE = 5  # passages in which a feature must occur to count
MAX_KNOWN = 1_000_000  # different tokens whose numbers a task keeps


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text, and the form they were found by."""

    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def known_forms(text: str) -> list[Span]:
    """Spans of the three known forms, by start."""
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in KEYWORDS):
        spans = [Span(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [Span(m.start(), kind, m.end()) for kind, form in ((1, ACCESS_KEY), (2, HEX)) for m in form.finditer(text)]
    return sorted(spans)


# ---------------------------------------------------------------- features

def shape(token: str) -> tuple[str, int, int]:
    """Kinds of characters in a token, its length in steps of 4, and how often letters, cases and digits alternate."""
    length = min(len(token) // 4, 9)
    if token.islower() and token.isalpha():
        return "a", length, 0
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "-" for c in token[:200]]
    return "".join(sorted(set(kinds))), length, min(sum(a != b for a, b in zip(kinds, kinds[1:])).bit_length(), 5)


def neighbour(token: str) -> str:
    """A token as its neighbours see it: a short word as it is, anything else by its kinds of characters."""
    if len(token) <= 12 and (token.isalpha() or not any(map(str.isdigit, token))):
        return token.lower()
    return "kinds " + shape(token)[0]


def own_features(token: str) -> list[str]:
    """The features that a token gives to itself."""
    kinds, length, changes = shape(token)
    return [f"{kinds} length {length}", f"{kinds} changes {changes}", "word" if kinds == "a" else "starts " + token[:4]]


def near_features(seen: str) -> list[str]:
    """The features that a neighbour gives to each of the tokens after it, and to the one before it."""
    return [*(f"{at} before {seen}" for at in range(1, BEFORE + 1)), f"after {seen}"]


def text_features(tokens: int, marks: int, digits: int) -> list[str]:
    """Features of the whole text: how many of its tokens are marks of code, and how many hold digits."""
    return [f"marks {min(20 * marks // max(tokens, 1), 9)}", f"digits {min(20 * digits // max(tokens, 1), 9)}"]


def _marks_and_digits(token: str) -> tuple[bool, bool]:
    return token[-1] in "={}<>;$#", not token.isalpha() and any(map(str.isdigit, token))


# ---------------------------------------------------------------- the field

class Field(NamedTuple):
    """Weights of each feature for the three tags, and of each tag after each other."""

    weights: dict[str, np.ndarray]
    follow: np.ndarray

    @property
    def certain(self) -> float:
        """A lead of the tag outside from which no neighbour can change it."""
        ends = np.vstack([self.follow, np.zeros(3)])  # the last row stands for no neighbour
        after = np.hstack([self.follow, np.zeros((3, 1))])
        return float((ends - ends[:, :1]).max() + (after - after[:1]).max())


def decode(scores: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """The best chain of tags for a row of scores (Viterbi)."""
    best = scores[0]
    came = np.zeros(scores.shape, int)
    for at in range(1, len(scores)):
        reached = best[:, None] + follow
        came[at] = reached.argmax(axis=0)
        best = reached.max(axis=0) + scores[at]
    tags = [int(best.argmax())]
    for at in range(len(scores) - 1, 0, -1):
        tags.append(int(came[at, tags[-1]]))
    return np.array(tags[::-1])


def decode_sparse(scores: np.ndarray, field: Field) -> np.ndarray:
    """The same chain; runs of tokens that are outside for certain are not searched."""
    tags = np.zeros(len(scores), int)
    open_ = np.flatnonzero(scores[:, OUT] - scores[:, 1:].max(axis=1) <= field.certain)
    for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if open_.size else []:
        # The certain tokens on both sides take part, so that the chain starts and ends outside.
        first, last = max(run[0] - 1, 0), min(run[-1] + 2, len(scores))
        tags[run] = decode(scores[first:last], field.follow)[run[0] - first:run[-1] + 1 - first]
    return tags


class Tagger(dict):
    """Numbers of the tokens seen so far; tokens that the field cannot tell apart share one."""

    def __init__(self, field: Field):
        super().__init__()
        self.field = field
        self.near = {feature.removeprefix("after ") for feature in field.weights if feature.startswith("after ")}
        self.near |= {feature[9:] for feature in field.weights if feature[1:9] == " before "}
        self.alike: dict[tuple, int] = {}
        self.scores = np.zeros((0, PLACES, 3))
        self.kinds = np.zeros((0, 2), int)

    def __missing__(self, token: str) -> int:
        own = tuple(feature for feature in own_features(token) if feature in self.field.weights)
        seen = neighbour(token)
        kind = own, seen if seen in self.near else None, _marks_and_digits(token)
        self[token] = number = self.alike.setdefault(kind, len(self.alike))
        return number

    def _weigh_new(self) -> None:
        """Add the weights of the kinds of tokens first seen in this text."""
        new = list(self.alike)[len(self.scores):]
        if new:
            weigh = lambda names: sum((self.field.weights.get(name, 0) for name in names), np.zeros(3))
            self.scores = np.concatenate([self.scores, [
                [weigh(own), *(weigh([name]) for name in near_features(seen or ""))] for own, seen, _ in new]])
            self.kinds = np.concatenate([self.kinds, [kind for _, _, kind in new]]).astype(int)

    def tags(self, tokens: list[str]) -> np.ndarray:
        """The tags of a text's tokens."""
        if len(self) > MAX_KNOWN:
            self.clear()
        numbers = np.fromiter(map(self.__getitem__, tokens), int, len(tokens))
        self._weigh_new()
        parts = self.scores[numbers]
        total = parts[:, 0].copy()
        for at in range(1, BEFORE + 1):
            total[at:] += parts[:-at, at]
        total[:-1] += parts[1:, -1]
        for feature in text_features(len(tokens), *self.kinds[numbers].sum(axis=0).tolist()):
            total += self.field.weights.get(feature, 0)
        return decode_sparse(total, self.field)

    def find(self, text: str) -> list[Span]:
        """Known forms and tagged secrets of a text, by start; a tagged span that overlaps a known form is left out."""
        spans = known_forms(text)
        tokens = TOKEN.findall(text)
        tags = self.tags(tokens) if tokens else np.zeros(0, int)
        if tags.any():
            places = [m.span() for m in TOKEN.finditer(text)]
            starts = np.flatnonzero((tags == BEGIN) | ((tags == INSIDE) & (np.r_[OUT, tags[:-1]] == OUT)))
            for start in starts:
                end = start + 1
                while end < len(tags) and tags[end] == INSIDE:
                    end += 1
                found = Span(places[start][0], 3, places[end - 1][1])
                if not any(span.start < found.end and found.start < span.end for span in spans if span.kind != 3):
                    spans.append(found)
        return sorted(spans)


# ---------------------------------------------------------------- training

def made_up_secret(random: np.random.Generator) -> tuple[list[str], list[str]]:
    """Tokens of an invented secret, some of several parts, and the words that announce it, if any."""
    alphabet = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
                "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
                "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"][random.integers(4)]
    parts = ["".join(random.choice(list(alphabet), random.integers(12, 65))) for _ in range(random.choice([1, 1, 1, 2, 3]))]
    lead = [[], ["password", ":"], ["token", "=", '"'], ["secret="], ["key", ":"], ["api_key=", '"'], ["Bearer"]]
    return lead[random.integers(len(lead))], [token for part in parts for token in (".", part)][1:]


def passage(text: str, seed: int) -> tuple[list[str], list[int], list[str]]:
    """``PASSAGE`` tokens around a known form of the text, or from anywhere, with their tags and the text's features."""
    found = list(TOKEN.finditer(text))
    spans = known_forms(text)
    tags = np.zeros(len(found), int)
    for span in spans:
        value = ASSIGNED.match(text, span.start).start(2) if span.kind == 0 else span.start
        inside = [n for n, m in enumerate(found) if m.end() > value and m.start() < span.end]
        tags[inside] = INSIDE
        tags[inside[:1]] = BEGIN
    tokens = [m[0] for m in found]
    begins = np.flatnonzero(tags == BEGIN)
    middle = int(begins[seed % len(begins)]) if len(begins) else seed % max(len(tokens), 1)
    start = max(0, min(middle - PASSAGE // 2, len(tokens) - PASSAGE))
    marks, digits = np.array([(0, 0), *map(_marks_and_digits, tokens)]).sum(axis=0).tolist()
    about = text_features(len(tokens), marks, digits)
    return tokens[start:start + PASSAGE], tags[start:start + PASSAGE].tolist(), about


def sample_passages(docs: DataFrame) -> list[tuple[list[str], list[int], list[str]]]:
    """Passages of up to ``MAX_PASSAGES`` texts; the texts themselves stay on the executors."""
    words = "|".join(KEYWORDS)
    known = F.col("text").rlike(f"(?i)({words})[\"']?\\x20*[:=]|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("seed"), text_or_empty().alias("text")).where("text != ''")
    # The smallest hashes are a bounded sample whatever the number of texts.
    seeds = written(rows.select("seed", known.alias("known")), "secret-seeds")
    chosen = [seeds.where(part).select("seed").distinct().orderBy("seed").limit(MAX_PASSAGES // 2) for part in ("known", "not known")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = [(seed, *passage(text, seed % (1 << 31))) for seed, text in zip(batch["seed"], batch["text"])]
            yield pd.DataFrame(cuts, columns=["seed", "tokens", "tags", "about"])

    schema = "seed long, tokens array<string>, tags array<int>, about array<string>"
    cuts = rows.join(F.broadcast(chosen[0].union(chosen[1])), "seed", "left_semi").mapInPandas(cut, schema).dropDuplicates(["seed"]).orderBy("seed").collect()
    return [(row["tokens"], row["tags"], row["about"]) for row in cuts]


def with_made_up_secrets(passages: Sequence[tuple], random: np.random.Generator) -> list[tuple]:
    """The passages, and a copy of each with an invented secret in it."""
    out = list(passages)
    for tokens, tags, about in passages:
        at = int(random.integers(len(tokens) + 1))
        while at < len(tags) and tags[at] == INSIDE:
            at += 1
        lead, secret = made_up_secret(random)
        own = [OUT] * len(lead) + [BEGIN] + [INSIDE] * (len(secret) - 1)
        out.append((tokens[:at] + lead + secret + tokens[at:], tags[:at] + own + tags[at:], about))
    return out


def train(passages: Sequence[tuple], epochs: int = 8, rate: float = 1.0, decay: float = 1e-4) -> Field:
    """Fit the field's weights to tagged passages by stochastic gradient ascent of their likelihood."""
    own = [[own_features(token) for token in tokens] for tokens, _, _ in passages]
    near = [[near_features(neighbour(token)) for token in tokens] for tokens, _, _ in passages]
    common = Counter(f for row in zip(own, near, passages) for f in {*chain(*row[0]), *chain(*row[1]), *row[2][2]})
    # Features of few passages would only learn these by heart.
    numbers = {f: n for n, f in enumerate(sorted(f for f, count in common.items() if count >= RARE), 1)}  # 0 pads
    length = max((len(tokens) for tokens, _, _ in passages), default=1)
    width = 3 + BEFORE + 1 + 2
    used = np.zeros((len(passages), length, width), int)
    truth = np.zeros((len(passages), length), int)
    mask = np.zeros((len(passages), length), bool)
    for row, (tokens, tags, about) in enumerate(passages):
        for at in range(len(tokens)):
            names = [*own[row][at], *(near[row][at - back][back - 1] for back in range(1, min(BEFORE, at) + 1)),
                     *(near[row][at + 1][-1:] if at + 1 < len(tokens) else []), *about]
            used[row, at, :len(names)] = [numbers.get(name, 0) for name in names]
        truth[row, :len(tags)], mask[row, :len(tags)] = tags, True
    weights, follow = np.zeros((len(numbers) + 1, 3)), np.zeros((3, 3))
    squares, follow_squares = np.full((len(numbers) + 1, 1), 1e-6), 1e-6
    random = np.random.default_rng(1)
    for _ in range(epochs):
        order = random.permutation(len(passages))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            feats, real, tags = used[chosen], mask[chosen], truth[chosen]
            marginal, pairs = _marginals(weights[feats].sum(axis=2), follow, real)
            error = (np.eye(3)[tags] - marginal) * real[..., None]
            slope = np.zeros_like(weights)
            np.add.at(slope, feats.ravel(), np.repeat(error.reshape(-1, 3), width, axis=0))
            slope[0] = 0
            both = (real[:, 1:] & real[:, :-1])[..., None, None]
            seen = np.eye(3)[tags[:, :-1]][..., None] * np.eye(3)[tags[:, 1:]][:, :, None]
            change = ((seen - pairs) * both).sum(axis=(0, 1))
            squares += (slope ** 2).mean(axis=1, keepdims=True)
            follow_squares += (change ** 2).mean()
            weights += rate * slope / np.sqrt(squares) - decay * weights
            follow += rate * change / np.sqrt(follow_squares) - decay * follow
    return Field({f: weights[n] for f, n in numbers.items()}, follow)


def _marginals(scores: np.ndarray, follow: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each tag and of each pair of neighbouring tags, for a block of passages."""
    size = scores.shape[1]
    step = np.exp(follow - follow.max())
    own = np.where(real[..., None], np.exp(scores - scores.max(axis=2, keepdims=True)), 1.0)
    forward, backward = np.empty_like(own), np.ones_like(own)
    forward[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for at in range(1, size):
        forward[:, at] = (forward[:, at - 1] @ step) * own[:, at]
        forward[:, at] /= forward[:, at].sum(axis=1, keepdims=True)
    for at in range(size - 2, -1, -1):
        # Padding behind the passage must not weigh on its last token.
        new = np.where(real[:, at + 1, None], (backward[:, at + 1] * own[:, at + 1]) @ step.T, 1.0)
        backward[:, at] = new / new.sum(axis=1, keepdims=True)
    marginal = forward * backward
    marginal /= marginal.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * step * (own * backward)[:, 1:, None, :]
    return marginal, pairs / pairs.sum(axis=(2, 3), keepdims=True)


def learn_field(docs: DataFrame) -> Field:
    """A field trained on passages of ``docs``; without texts, one that tags nothing."""
    passages = sample_passages(docs)
    if not passages:
        return Field({}, np.zeros((3, 3)) - np.array([0, 1, 1]))
    return train(with_made_up_secrets(passages, np.random.default_rng(0)))


# ---------------------------------------------------------------- scans

def find_secrets(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Every secret of every row of ``docs`` (``doc_id``, ``text``).

    ``n_assign``, ``n_access`` and ``n_hex`` count the known forms, whose spans
    (``kind:start:end``, in characters) ``base_sha256`` digests.  ``spans``
    lists these and the tagged ones.  All of each text is read.  Null and
    empty texts have no spans; repeated rows are scanned each; other columns
    are ignored.  The field is learnt from ``docs`` unless one is given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or learn_field(docs))

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                spans = tagger.find(text)
                base = [span for span in spans if span.kind < 3]
                digest = hashlib.sha256(",".join(map(str, base)).encode()).hexdigest()
                rows.append([*(sum(span.kind == kind for span in base) for kind in range(3)), digest, ",".join(map(str, spans))])
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    found = F.pandas_udf(scan, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    return docs.select("doc_id", found(text_or_empty()).alias("found")).select("doc_id", "found.*")


def find_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of ``documents``."""
    return find_secrets(read_table(spark, folder, "documents"))
