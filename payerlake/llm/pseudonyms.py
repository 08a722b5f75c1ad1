"""Format-preserving pseudonyms: personal numbers, dates and addresses are permuted under a key.

A Feistel cipher permutes each value within the values of its own format: a
card number stays a number that passes the card check, a date stays a date, an
address keeps its punctuation.  Equal values get equal pseudonyms in every
document, so records stay linked, and only the key's owner can reverse them.
"""

from __future__ import annotations

import datetime
import re
import secrets
from bisect import bisect_left
from collections.abc import Callable
from functools import cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.sources.tables import read_table

# Session setting that holds the key as text.  Without it each run draws its own.
KEY_SETTING = "spark.payerlake.pseudonymKey"

ROUNDS = 8
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73049  # up to 2099-12-31

# What is looked for, first match first.  Every pattern starts where a word starts, so long words cost no more.
FOUND = re.compile(r"""
    (?P<mail>(?<![\w.+%-])[\w.+%-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+)
  | (?P<ip>(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d))
  | (?P<date>(?<![\w/-])(?:\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?:(?=T\d\d)|(?![\w/-])))
  | (?P<number>(?<!\w)(?<!\d[.-])(?:\d{9,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{3}-\d\d-\d{4}
      |\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}|\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?![\w]))
  | (?P<secret>(?<![A-Za-z0-9])(?=[A-Za-z]{0,99}\d)(?=\d{0,99}[A-Za-z])[A-Za-z0-9]{16,}(?![A-Za-z0-9]))
""", re.VERBOSE)

DATE_FORMATS = {"-": "%Y-%m-%d", "/": "%m/%d/%Y", ".": "%d.%m.%Y"}


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """The image of ``value`` under a keyed permutation of 0 to ``size`` - 1, or its origin with ``back``."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in (range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)):
            if back:
                left, right = right ^ _round(left, turn, size, key, width) & mask, left
            else:
                left, right = right, left ^ _round(right, turn, size, key, width) & mask
        value = left << half | right
        if value < size:  # else walk on until the value is in range again
            return value


def _round(half: int, turn: int, size: int, key: bytes, width: int) -> int:
    told = b"%d|%d|%d" % (turn, size, half)
    return int.from_bytes(b"".join(blake2b(told, digest_size=64, key=key, salt=b"%d" % part).digest()
                                   for part in range(width // 64 + 1))[:width], "big")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _number(found: str, key: bytes, back: bool) -> str:
    """Permute the digits; a country code stays, and so does passing or failing the card check."""
    code = re.match(r"\+\d{1,3}(?=[ (-])", found)
    kept = code[0] if code else ""
    rest = found[len(kept):]
    digits = re.sub(r"\D", "", rest)
    valid, new = _luhn(digits), digits
    while True:
        new = str(permute(int(new), 10 ** len(digits), key, back)).zfill(len(digits))
        if _luhn(new) == valid:
            break
    place = iter(new)
    return kept + re.sub(r"\d", lambda _: next(place), rest)


@cache
def _days(short_month: bool, short_day: bool) -> list[int]:
    """The days of 1900 to 2099, without those whose month or day needs two digits where it has to be short."""
    dates = map(datetime.date.fromordinal, range(FIRST_DAY, FIRST_DAY + DAYS))
    return [n for n, one in enumerate(dates) if not (short_month and one.month > 9 or short_day and one.day > 9)]


def _date(found: str, key: bytes, back: bool) -> str:
    """Permute the day among all days of 1900 to 2099 that are written alike; other dates and impossible ones stay."""
    sign = re.search(r"\D", found)[0]
    form = DATE_FORMATS[sign]
    try:
        day = datetime.datetime.strptime(found, form).toordinal() - FIRST_DAY
    except ValueError:
        return found
    if not 0 <= day < DAYS:
        return found
    widths = dict(zip(form.split(sign), map(len, found.split(sign))))
    days = _days(widths["%m"] == 1, widths["%d"] == 1)
    new = datetime.date.fromordinal(FIRST_DAY + days[permute(bisect_left(days, day), len(days), key, back)])
    values = {"%Y": new.year, "%m": new.month, "%d": new.day}
    return sign.join(str(values[part]).zfill(width) for part, width in widths.items())


def _ip(found: str, key: bytes, back: bool) -> str:
    parts = [int(part) for part in found.split(".")]
    if max(parts) > 255:
        return found
    new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, back)
    return ".".join(map(str, new.to_bytes(4, "big")))


def _letters(found: str, key: bytes, back: bool) -> str:
    """Permute ASCII letters and digits within their own kinds; all else stays in place."""
    kinds = [("a", 26) if "a" <= c <= "z" else ("A", 26) if "A" <= c <= "Z" else ("0", 10) if "0" <= c <= "9"
             else (c, 1) for c in found]
    value, size = 0, 1
    for c, (first, count) in zip(found, kinds):
        value, size = value * count + ord(c) - ord(first), size * count
    value, out = permute(value, size, key, back), []
    for first, count in reversed(kinds):
        value, at = divmod(value, count)
        out.append(chr(ord(first) + at))
    return "".join(reversed(out))


def _mail(found: str, key: bytes, back: bool) -> str:
    """Permute the address but for its top-level domain."""
    head, dot, top = found.rpartition(".")
    return _letters(head, key, back) + dot + top


CHANGES: dict[str, Callable[[str, bytes, bool], str]] = {
    "mail": _mail, "ip": _ip, "date": _date, "number": _number, "secret": _letters}


def pseudonymise_text(text: str | None, key: bytes, back: bool = False) -> tuple[str | None, int]:
    """The text with all values found replaced, and their number; null stays null.

    With ``back`` pseudonyms are turned into the original values again.
    """
    if not text or not re.search(r"[0-9@]", text):
        return text, 0
    count = 0

    def change(match: re.Match) -> str:
        nonlocal count
        count += 1
        return CHANGES[match.lastgroup](match[0], key, back)

    return FOUND.sub(change, text), count


def pseudonymised(text: Column, key: bytes, back: bool = False) -> Column:
    """Struct of ``text`` and ``n_values``, the number of values replaced in it."""
    def change(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymise_text(one, key, back) for one in texts], columns=["text", "n_values"])

    return F.pandas_udf(change, "text string, n_values long")(text)


def session_key(spark: SparkSession) -> bytes:
    """The key of ``KEY_SETTING``, or one drawn for this run, which links its documents but no later ones."""
    told = spark.conf.get(KEY_SETTING, None)
    return blake2b(told.encode()).digest() if told else secrets.token_bytes(64)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """All rows and columns of ``docs`` with personal values in ``text`` replaced."""
    changed = docs.withColumn("text", pseudonymised(F.col("text"), key)["text"])
    return changed.select(*docs.columns)


def pseudonyms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymised text of every row of ``documents`` and the number of values replaced."""
    changed = pseudonymised(F.col("text"), session_key(spark)).alias("changed")
    return read_table(spark, folder, "documents").select("doc_id", changed).select("doc_id", "changed.*")
