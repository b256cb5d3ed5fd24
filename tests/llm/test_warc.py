"""Tests for byte-exact WARC round trips, corrupt files, and records derived from responses."""

import base64
import gzip
import hashlib
import json
import zlib
from random import Random

import pytest
from pyspark.sql.functions import col, lit, nullif, sha1, when

from growthflow.llm import http_payload, warc
from growthflow.llm.derivatives import derive_records
from growthflow.llm.http_payload import read_response
from growthflow.llm.warc import header, new_record, read_warc, write_warc
from tests.support.rows import make_df, collect_sorted_rows

# All responses in this module are synthetic; the malformed ones are intentional.
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n"
HTML_PAGE = (
    "<!DOCTYPE html><title>Caf&eacute;</title><script>x = '</p>'</script><!-- <p>no</p> -->"
    "<p title='a > b'>One <b>bo</b>ld\n word<br>1 < 2 <A HREF=\"/x?a=1&amp;b\">link</A></p>é"
).encode()
EXPECTED_TEXT = "Café\nOne bold word\n1 < 2 link\né"


def compute_sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block, kind="response", **fields):
    headers = {
        "WARC-Type": kind,
        **{f"WARC-{k.replace('_', '-')}": v for k, v in fields.items()},
    }
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.0\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_edge_case_blocks():
    rng = Random(1)
    random_blocks = [
        bytes(rng.choices(b"\r\r\n\n\xff\0W", k=rng.randrange(300))) for _ in range(200)
    ]
    return [b"", rng.randbytes(3 << 20), record(b"inner") * 2, *random_blocks]


@pytest.fixture
def read(spark, tmp_path):
    def read_bytes(data, name="crawl.warc"):
        (tmp_path / name).write_bytes(data)
        return read_warc(spark, str(tmp_path / name))

    return read_bytes


@pytest.mark.parametrize("name", ["crawl.warc", "crawl.warc.gz"])
def test_reads_arbitrary_binary_blocks(read, name):
    encode = gzip.compress if name.endswith(".gz") else bytes
    actual = read(
        b"".join(encode(record(block)) for block in make_edge_case_blocks()), name
    )
    expected = [("WARC/1.0", block, None) for block in sorted(make_edge_case_blocks())]
    assert collect_sorted_rows(actual, "version", "block", "problem") == expected


@pytest.fixture
def small_splits(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "1m")
    yield
    spark.conf.set(config_key, original_value)


@pytest.mark.parametrize("name", ["crawl.warc", "crawl.warc.wat", "crawl.warc.wet"])
def test_streams_uncompressed_file_in_bounded_batches(
    read, small_splits, monkeypatch, name
):
    original_frame_files = warc._frame_files

    def check_batch_size(batch):
        if batch.nbytes > 4 << 20:
            raise ValueError(f"A worker was sent {batch.nbytes} bytes at once.")
        return batch

    monkeypatch.setattr(
        warc,
        "_frame_files",
        lambda batches: original_frame_files(map(check_batch_size, batches)),
    )
    blocks = [record(Random(n).randbytes(10_000)) * 4 for n in range(300)]
    actual = read(b"".join(map(record, blocks)), name).select(sha1("block"), "problem")
    assert collect_sorted_rows(actual) == sorted(
        (hashlib.sha1(block).hexdigest(), None) for block in blocks
    )


def test_detects_truncation_per_uncompressed_file(spark, tmp_path):
    for missing_bytes in range(7):
        data = record(b"%d body" % missing_bytes)
        (tmp_path / f"{missing_bytes}.warc").write_bytes(
            data[: len(data) - missing_bytes]
        )
    blocks = [b"1 body", b"2 body", b"3 body", b"4 body", b"5 bod", b"6 bo"]
    expected = [(b"0 body", None), *[(block, "truncated") for block in blocks]]
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path)), "block", "problem")
        == expected
    )


@pytest.mark.parametrize("compress", [False, True])
def test_read_write_round_trip_is_byte_exact(read, tmp_path, compress):
    blocks = [*make_edge_case_blocks(), bytes(17 << 20), b"last"]
    data = b"".join(
        record(block, Target_URI="http://é.example/a:b") for block in blocks
    )
    write_warc(read(data), str(tmp_path / "copy"), compress)
    (output_file,) = (tmp_path / "copy").glob("[!.]*")
    assert output_file.name.endswith(".warc.gz" if compress else ".warc")
    assert (gzip.decompress if compress else bytes)(output_file.read_bytes()) == data
    if compress:
        first_member = zlib.decompressobj(31).decompress(output_file.read_bytes())
        assert first_member == record(b"", Target_URI="http://é.example/a:b")


def test_reports_corrupt_records_without_losing_valid_ones(read):
    folded_header_record = (
        b"WARC/1.1\nwarc-type: re\n\tsource\ncontent-length:2\n\nok\n\n"
    )
    truncated_record = b"WARC/1.0\r\nContent-Length: 999999999999\r\n\r\ncut"
    actual = read(
        b"junk\r\n"
        + folded_header_record
        + b"WARC/1.0\r\n\r\n"
        + record(b"fine")
        + truncated_record
    )
    assert collect_sorted_rows(
        actual.select("block", header("WARC-Type"), "problem")
    ) == [
        (b"", None, "no_length"),
        (b"cut", None, "truncated"),
        (b"fine", "response", None),
        (b"junk", None, "unframed"),
        (b"ok", "re source", None),
    ]


def test_derived_records_reference_source_and_preserve_headers(spark, read, tmp_path):
    source = record(
        HTTP_HEADERS + HTML_PAGE,
        Record_ID="<urn:x:1>",
        Target_URI="http://a.example/",
        Date="2025-01-01T00:00:00Z",
        Payload_Digest=compute_sha1_digest(HTML_PAGE),
        Block_Digest=compute_sha1_digest(HTTP_HEADERS + HTML_PAGE),
    )
    records = read(record(b"GET /", "request") + source)
    write_warc(derive_records(records), str(tmp_path / "derived"))
    metadata, conversion = read_warc(spark, str(tmp_path / "derived")).collect()

    for derived, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert dict(derived.headers).items() >= {
            ("WARC-Type", warc_type),
            ("WARC-Refers-To", "<urn:x:1>"),
            ("WARC-Target-URI", "http://a.example/"),
            ("WARC-Date", "2025-01-01T00:00:00Z"),
            ("WARC-Block-Digest", compute_sha1_digest(derived.block)),
        }
    conversion_id = dict(conversion.headers)["WARC-Record-ID"]
    parsed_metadata = json.loads(metadata.block)
    assert conversion.block.decode() == EXPECTED_TEXT
    assert dict(metadata.headers)["WARC-Concurrent-To"] == conversion_id
    expected_page = {
        "title": "Café",
        "links": ["/x?a=1&b"],
        "conversion_id": conversion_id,
    }
    assert parsed_metadata["page"] == expected_page
    assert (
        parsed_metadata["warc"]["payload_digest"],
        parsed_metadata["warc"]["intact"],
    ) == (compute_sha1_digest(HTML_PAGE), True)
    for section, original in (("warc", source), ("http", HTTP_HEADERS)):
        header_lines = original.split(b"\r\n\r\n")[0].decode().split("\r\n")[1:]
        assert [
            "{name}: {value}".format(**entry)
            for entry in parsed_metadata[section]["headers"]
        ] == header_lines


def test_derive_records_handles_edge_case_responses(read):
    image = record(
        b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89", Record_ID="image"
    )
    bad_digest_record = record(
        HTTP_HEADERS + HTML_PAGE,
        Record_ID="forged",
        Payload_Digest=compute_sha1_digest(b"another"),
    )
    records = read(
        image
        + bad_digest_record * 2
        + record(HTTP_HEADERS)
        + record(b"", Record_ID="null")
    )
    conflicting_columns = {
        name: lit(1) for name in ("page", "source", "warc_type", "content")
    }
    derived = derive_records(
        records.withColumns({"block": nullif("block", lit(b"")), **conflicting_columns})
    )
    record_counts = derived.groupBy(
        "refers_to", "warc_type", "intact", "record_id"
    ).count()
    assert collect_sorted_rows(record_counts.drop("record_id")) == [
        ("forged", "conversion", False, 2),
        ("forged", "metadata", False, 2),
        ("image", "metadata", None, 1),
        ("null", "metadata", None, 1),
        (None, "conversion", None, 1),
        (None, "metadata", None, 1),
    ]
    null_header_records = records.withColumn(
        "headers", when(lit(False), col("headers"))
    )
    assert collect_sorted_rows(derive_records(null_header_records)) == []


def test_empty_archive_has_no_derived_records(read):
    assert collect_sorted_rows(derive_records(read(b""))) == []


def test_new_record_prevents_header_injection():
    df = make_df("uri string, text string", [("a\r\n\r\nb", None)])
    fields = {"URI": col("uri"), "Gone": col("text")}
    actual = df.select(new_record(fields, col("text"))).first()[0]
    expected = {
        "URI": "a b",
        "WARC-Block-Digest": compute_sha1_digest(b""),
        "Content-Length": "0",
    }
    assert dict(actual.headers) == expected


def encode_chunked(data):
    return b"".join(
        b"%x;note\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (data[:9], data[9:], b"")
    )


@pytest.mark.parametrize(
    ("fields", "payload"),
    [
        (b"Transfer-Encoding: chunked", encode_chunked(HTML_PAGE)),
        (b"Transfer-Encoding: chunked", HTML_PAGE),
        (
            b"Content-Encoding: GZIP\r\nTransfer-Encoding: chunked",
            encode_chunked(gzip.compress(HTML_PAGE)),
        ),
        (b"Content-Encoding: deflate", zlib.compress(HTML_PAGE, wbits=-15)),
        (
            b"Content-Type: text/html; charset=ISO-8859-1",
            HTML_PAGE.decode().encode("latin-1"),
        ),
        (b"Content-Type: text/html; charset=unheard-of", HTML_PAGE),
        (
            b"Server: x",
            b"<meta charset='cp1252'>" + HTML_PAGE.decode().encode("cp1252"),
        ),
        (b"Server: x", HTML_PAGE.decode().encode("utf-16")),
    ],
    ids=range(8),
)
def test_decodes_http_encodings_and_charsets(fields, payload):
    assert (
        read_response(b"HTTP/1.1 200 OK\r\n" + fields + b"\r\n\r\n" + payload).text
        == EXPECTED_TEXT
    )


def test_reports_decompression_bomb(monkeypatch):
    monkeypatch.setattr(http_payload, "MAX_UNPACKED_BYTES", 1000)
    block = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(
        bytes(10**6)
    )
    assert read_response(block).problem == "not_unpacked"


@pytest.mark.parametrize(
    "opener", [b"<script>", b"<!--", b"<a ", b"<a b='", b"<title "]
)
def test_parses_unclosed_markup_in_linear_time(opener):
    assert read_response(HTTP_HEADERS + b"kept" + opener * 100_000).text == "kept"
