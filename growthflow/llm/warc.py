"""Read, build and write web archive records (WARC, ISO 28500).

Each record is a row with a ``version``, its ``headers`` as an array of ``name`` and ``value`` structs
in their original order, and a binary ``block``. File I/O uses Spark's built-in readers and writers,
so it works on any file system that Spark supports.
"""

import gzip
import io
import math
import re
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter
from string import ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    regexp_substr,
    sha1,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
)

from growthflow.files import Folder
from growthflow.llm.batches import MEGABYTE, python_values
from growthflow.llm.text import let
from growthflow.llm.workers import map_chunks, configure_workers

CRLF = "\r\n"
_RECORD_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
_LENGTH = re.compile(
    rb"^content-length[ \t]*:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_FRAMED_COLUMNS = ("file", "head", "block", "problem")
_UNCOMPRESSED_SUFFIXES = (".warc", ".warc.wat", ".warc.wet")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files at a path, each within a single task.

    Files are streamed whether they are compressed as a whole, per record or not at all, so memory
    use is independent of file size. Records are framed by ``Content-Length``, so a block may hold
    any bytes, even another archive. Nothing is silently dropped: ``problem`` is ``unframed`` for
    bytes outside any record, ``no_length`` or ``truncated`` for a corrupt record, and otherwise null.

    Returns:
        A DataFrame with ``file``, ``version``, ``headers``, ``block`` and ``problem`` columns.
    """
    configure_workers(spark)
    uncompressed_dfs = [
        _pieces(spark, path, f"*{suffix}", _unsplittable_read_options(spark, suffix))
        for suffix in _UNCOMPRESSED_SUFFIXES
    ]
    compressed_df = _pieces(spark, path, "*.warc*.gz", {}).withColumn("size", lit(-1))
    chunks_df = reduce(
        lambda acc, df: acc.union(df), [*uncompressed_dfs, compressed_df]
    )
    schema = "file string, head string, block binary, problem string"
    return chunks_df.mapInArrow(_frame_files, schema).select(
        "file",
        regexp_substr("head", lit(r"^\S+")).alias("version"),
        parse_headers(col("head")).alias("headers"),
        "block",
        "problem",
    )


def write_warc(records_df: DataFrame, path: str, compress: bool = True) -> None:
    """Append one WARC file per partition of ``records_df`` to a folder.

    Records are compressed individually, as other tools expect, so each can be indexed by offset.
    """
    folder = Folder(records_df.sparkSession, path)
    suffix = ".warc.gz" if compress else ".warc"
    header_lines = transform(
        "headers", lambda h: concat(h["name"], lit(": "), h["value"])
    )
    raw_headers = concat_ws(CRLF, "version", header_lines, lit(CRLF))
    contents = concat(raw_headers.cast("binary"), coalesce("block", lit(b"")))
    separator = _RECORD_END
    if compress:
        contents = map_chunks(_gzip_members, contents, "binary")
        separator = b"\0"
    with folder.staging() as staging_path:
        records_df.select(contents.cast("string")).write.text(
            staging_path, lineSep=separator.decode()
        )
        for name in Folder(records_df.sparkSession, staging_path).names("part-*"):
            folder.publish_file(
                f"{staging_path}/{name}", name.partition(".")[0] + suffix
            )


def new_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Build a WARC record struct, adding the content length and block digest headers.

    Null headers are dropped, line breaks in a value become a space, and a null block becomes empty.
    """

    def build_record(data: Column) -> Column:
        all_headers = {
            **headers,
            "WARC-Block-Digest": digest(data),
            "Content-Length": length(data),
        }
        header_array = array(
            *[
                struct(
                    lit(name).alias("name"), _replace_line_breaks(value).alias("value")
                )
                for name, value in all_headers.items()
            ]
        )
        non_null_headers = F.filter(
            header_array, lambda entry: entry["value"].isNotNull()
        ).alias("headers")
        return struct(
            lit("WARC/1.1").alias("version"), non_null_headers, data.alias("block")
        )

    return let(coalesce(block.cast("binary"), lit(b"")), build_record)


def parse_headers(raw_headers: Column) -> Column:
    """Parse the WARC or HTTP header fields after the first line, unfolding continuation lines."""

    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t\r"))
        return struct(trim(name).alias("name"), value.alias("value"))

    lines = split(regexp_replace(raw_headers, r"\r?\n[ \t]+", " "), "\n")
    return transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_field,
    )


def header(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    return get(F.filter(headers, lambda h: lower(h["name"]) == name.lower()), 0)[
        "value"
    ]


def digest(data: Column) -> Column:
    """Return the Base32 SHA-1 digest of ``data`` prefixed with ``sha1:``, the format crawlers use."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        ]
        base32_digits = concat(*[lpad(group, 8, "0") for group in groups])
        return translate(
            base32_digits, digits + ascii_uppercase[:22], ascii_uppercase + "234567"
        )

    return concat(lit("sha1:"), let(sha1(data), hex_to_base32))


def record_id(*names: Column) -> Column:
    """Build a name-based UUID, so that IDs are deterministic across task retries and reruns."""
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        sha1(concat_ws(" ", *names)), uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _pieces(
    spark: SparkSession, path: str, pattern: str, options: Mapping[str, str]
) -> DataFrame:
    """Read files as chunks split after each blank line, along with the file ``size``.

    The last chunk always ends in a blank line, even if the file does not.
    """
    reader = spark.read.options(**options)
    return reader.text(
        path, lineSep=_RECORD_END.decode(), pathGlobFilter=pattern
    ).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("size"),
        concat(col("value").cast("binary"), lit(_RECORD_END)).alias("piece"),
    )


def _unsplittable_read_options(spark: SparkSession, suffix: str) -> dict[str, str]:
    """Return reader options that make uncompressed files unsplittable via a passthrough codec.

    A task starting mid-file could not distinguish a top-level record from one nested in a block.
    """
    codec = "org.apache.hadoop.io.compress.PassthroughCodec"
    # Read the option key from the codec class, because it differs in Hadoop's shaded client.
    extension_key = getattr(spark.sparkContext._jvm, codec).OPT_EXTENSION
    return {"io.compression.codecs": codec, extension_key: suffix}


def _replace_line_breaks(value: Column) -> Column:
    return regexp_replace(value.cast("string"), r"[\r\n]+", " ")


def _gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the trailing zero byte, which the writer restores as a separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended first.
    """
    members = [
        gzip.compress(record + _RECORD_END, 6, mtime=0)
        for record in python_values(records)
    ]
    padded = (
        member + gzip.compress(b"", mtime=0) if member[-1] else member
        for member in members
    )
    return pa.array([member[:-1] for member in padded])


def _frame_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse file chunks, which arrive in file order, into batches of records."""
    fields = [
        (c, pa.binary() if c == "block" else pa.string()) for c in _FRAMED_COLUMNS
    ]
    chunks = (
        row for batch in batches for row in zip(*map(python_values, batch.columns))
    )
    rows, buffered_bytes = [], 0
    for (file_path, file_size), file_chunks in groupby(chunks, itemgetter(0, 1)):
        stream = io.BufferedReader(
            _ConcatenatedStream(map(itemgetter(2), file_chunks), int(file_size))
        )
        for raw_headers, block, problem in _frame_records(stream):
            rows.append(
                (file_path, raw_headers.decode("utf-8", "replace"), block, problem)
            )
            buffered_bytes += len(raw_headers) + len(block)
            if buffered_bytes >= MEGABYTE:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(fields))
                )
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _frame_records(
    stream: io.BufferedReader,
) -> Iterator[tuple[bytes, bytes, str | None]]:
    """Yield ``(raw_headers, block, problem)`` for each record and for unframed bytes between them."""
    unframed = bytearray()
    while True:
        line = stream.readline(MEGABYTE)
        version_match = _VERSION.fullmatch(line)
        if not version_match:
            unframed += line
        if version_match or not line or len(unframed) >= MEGABYTE:
            if unframed.strip():
                yield b"", bytes(unframed.strip(b"\r\n")), "unframed"
            unframed.clear()
        if version_match:
            yield _read_record(line, stream)
        if not line:
            return


def _read_record(
    first_line: bytes, stream: io.BufferedReader
) -> tuple[bytes, bytes, str | None]:
    lines = [first_line]
    while (line := stream.readline()).rstrip(b"\r\n"):
        lines.append(line)
    raw_headers = b"".join(lines)
    if not (length_match := _LENGTH.search(raw_headers)):
        return raw_headers, b"", "no_length"
    # Content-Length is untrusted, so read in chunks instead of allocating that size up front.
    chunks, remaining_bytes = [], int(length_match[1])
    while chunk := stream.read(min(remaining_bytes, MEGABYTE)):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    is_complete = not remaining_bytes and all(
        stream.readline(2) in (b"\r\n", b"\n") for _ in range(2)
    )
    return raw_headers, b"".join(chunks), None if is_complete else "truncated"


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over consecutive chunks, limited to ``size`` bytes (unlimited if negative)."""

    def __init__(self, chunks: Iterator[bytes], size: int) -> None:
        self._pieces, self._current = chunks, io.BytesIO()
        self._left = size if size >= 0 else math.inf

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._current = io.BytesIO(chunk)
        bytes_read = min(bytes_read, self._left)
        self._left -= bytes_read
        return bytes_read
