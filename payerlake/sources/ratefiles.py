"""Reading payer rate files: the two big top-level arrays of a plain or gzipped JSON document.

A rate file is one JSON object whose ``provider_references`` and
``in_network`` arrays can hold millions of elements, so the file cannot be
read as one JSON value.  Each file is streamed by one task: a small scanner
walks the top-level object and emits every element of the wanted arrays as
JSON text with its array position, reading the file in chunks so memory is
bounded by the largest single element, not the file.  Gzipped files cannot
be split, which is why the unit of work is the file; the element texts are
then spread over the cluster and parsed by Spark's native JSON reader with
an explicit schema.

Files are opened through PyArrow's file systems, so local, HDFS and object
store paths work the same way.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.sources.files import located, require_files

# Element schemas of the two arrays, as the rate tables store them.
REFERENCE_SCHEMA = ("provider_group_id bigint, "
                    "provider_groups array<struct<npi:array<string>,tin:struct<type:string,value:string>>>")
PRICE_SCHEMA = ("struct<negotiated_rate:double,negotiated_type:string,billing_class:string,"
                "service_code:array<string>,modifier:string,expiration_date:string>")
ITEM_SCHEMA = ("negotiation_arrangement string, name string, billing_code_type string, "
               "billing_code_type_version string, billing_code string, "
               f"negotiated_rates array<struct<provider_references:array<bigint>,"
               f"negotiated_prices:array<{PRICE_SCHEMA}>>>")

ARRAYS = ("provider_references", "in_network")
CHUNK_CHARS = 1 << 20
WHITESPACE = " \t\r\n"


class _Reader:
    """Text buffer over a byte stream with incremental UTF-8 decoding."""

    def __init__(self, stream, chunk: int):
        self.stream, self.chunk = stream, chunk
        self.decoder = codecs.getincrementaldecoder("utf-8")()
        self.buf, self.pos, self.eof = "", 0, False

    def fill(self) -> bool:
        """Read one more chunk; False at the end of the stream."""
        if self.eof:
            return False
        data = self.stream.read(self.chunk)
        if not data:
            self.eof = True
            self.buf = self.buf[self.pos:] + self.decoder.decode(b"", final=True)
            self.pos = 0
            return False
        self.buf = self.buf[self.pos:] + self.decoder.decode(data)
        self.pos = 0
        return True

    def peek(self) -> str:
        """Next non-blank character (consumed blanks), or '' at the end."""
        while True:
            while self.pos < len(self.buf) and self.buf[self.pos] in WHITESPACE:
                self.pos += 1
            if self.pos < len(self.buf):
                return self.buf[self.pos]
            if not self.fill():
                return ""

    def expect(self, char: str) -> None:
        if self.peek() != char:
            raise ValueError(f"expected {char!r} in rate file, found {self.peek()!r}")
        self.pos += 1

    def value(self, decoder: json.JSONDecoder):
        """Decode the next JSON value; returns (value, its text)."""
        self.peek()
        while True:
            try:
                value, end = decoder.raw_decode(self.buf, self.pos)
                # a number may continue past the buffer: only accept it when more text follows
                if end < len(self.buf) or self.eof:
                    text = self.buf[self.pos:end]
                    self.pos = end
                    return value, text
            except json.JSONDecodeError:
                if self.eof:
                    raise
            self.chunk = max(self.chunk, (len(self.buf) - self.pos) * 2)
            self.fill()


def _open(path: str):
    fs, inner = located(path)
    return fs.open_input_stream(inner, compression="gzip" if path.endswith(".gz") else None)


def rate_file_elements(path: str, chunk: int = CHUNK_CHARS,
                       wanted: tuple[str, ...] = ARRAYS) -> Iterator[tuple[str, int, str]]:
    """(array name, position, element JSON) for every element of the ``wanted`` top-level arrays.

    Reading ends with the last of them; the other array is passed over one
    element at a time.
    """
    decoder, missing = json.JSONDecoder(), set(wanted)
    with _open(path) as stream:
        reader = _Reader(stream, chunk)
        reader.expect("{")
        if reader.peek() == "}":
            return
        while True:
            key, _ = reader.value(decoder)
            reader.expect(":")
            if key in ARRAYS and reader.peek() == "[":
                reader.expect("[")
                index = 0
                if reader.peek() == "]":
                    reader.expect("]")
                else:
                    while True:
                        _, text = reader.value(decoder)
                        if key in wanted:
                            yield key, index, text
                        index += 1
                        if reader.peek() == ",":
                            reader.expect(",")
                            continue
                        reader.expect("]")
                        break
                missing.discard(key)
                if not missing:
                    return
            else:
                reader.value(decoder)
            if reader.peek() == ",":
                reader.expect(",")
                continue
            reader.expect("}")
            return


def _elements(batches: Iterator[pa.RecordBatch], array: str, batch_chars: int) -> Iterator[pa.RecordBatch]:
    """Elements of one array of each listed file, in batches of about ``batch_chars`` characters."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            name = path.rsplit("/", 1)[-1]
            positions, texts, size = [], [], 0
            for _, position, text in rate_file_elements(path, wanted=(array,)):
                positions.append(position), texts.append(text)
                size += len(text)
                if size >= batch_chars:
                    yield _element_batch(name, positions, texts)
                    positions, texts, size = [], [], 0
            if texts:
                yield _element_batch(name, positions, texts)


def _element_batch(name: str, positions: list[int], texts: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * len(texts)), pa.array(positions, pa.int64()), pa.array(texts)],
        names=["file_name", "position", "element"])


def read_rate_files(spark: SparkSession, path: str, glob: str | None = None,
                    spread: int | None = None, batch_chars: int = 8 << 20) -> tuple[DataFrame, DataFrame]:
    """(provider references, items) of every rate file under ``path``.

    References: ``file_name``, ``ref_index``, ``provider_group_id``,
    ``provider_groups``.  Items: ``file_name``, ``item_index`` and the item
    fields.  ``file_name`` is the name of the landed file.  One task streams
    each file and hands its elements on in batches of ``batch_chars``
    characters; they are then spread over ``spread`` partitions (default: the
    session's shuffle partitions) for parsing.  Each of the two results reads
    its own array only.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # The listing scan places files by size (a large file gets a task of its own) and
    # reads no content; a shuffle here would let adaptive execution pack all paths into one task.
    listing = require_files(reader.load(path), path).select("path")
    parts = spread or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def elements(array: str) -> DataFrame:
        return listing.mapInArrow(lambda it: _elements(it, array, batch_chars),
                                  "file_name string, position bigint, element string").repartition(parts)

    refs = (elements("provider_references")
            .select("file_name", F.col("position").alias("ref_index"),
                    F.from_json("element", REFERENCE_SCHEMA).alias("r"))
            .select("file_name", "ref_index", "r.*"))
    items = (elements("in_network")
             .select("file_name", F.col("position").alias("item_index"),
                     F.from_json("element", ITEM_SCHEMA).alias("i"))
             .select("file_name", "item_index", "i.*"))
    return refs, items
