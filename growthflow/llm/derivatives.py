"""Derive metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record whose JSON contains all of the source's WARC and HTTP
headers, its declared and computed digests, and the page title and links. A response with text also
produces a ``conversion`` record. Both reference the response by id, and the metadata record also
references the conversion. Each record is processed independently, so the job needs no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    stack,
    struct,
    substr,
    to_json,
    upper,
    when,
)

from growthflow.llm.batches import MEGABYTE, python_values
from growthflow.llm.http_payload import Response, read_response
from growthflow.llm.warc import digest, header, new_record, parse_headers, record_id
from growthflow.llm.workers import map_chunks
from growthflow.operators.columns import with_column_no_pushdown

_PLAIN_TEXT = "text/plain; charset=utf-8"
_PAGE_SCHEMA = (
    "head string, problem string, text string, title string, links array<string>"
)
_PAGE_ARROW_TYPE = pa.struct(
    [
        (name, pa.list_(pa.string()) if name == "links" else pa.string())
        for name in Response._fields
    ]
)


def derive_records(records: DataFrame) -> DataFrame:
    """Return the derived records of all responses, ready for ``write_warc``.

    Other record types are skipped. A response that is not HTTP, is not text or cannot be
    decompressed produces only a metadata record with the reason. A null block is treated as empty.
    A corrupt block is converted as is, with ``intact`` set to false. Ids are deterministic, so
    duplicate responses produce identical records. A response without an id produces records with a
    null ``refers_to``.

    Returns:
        ``warc_type``, ``record_id``, ``refers_to`` and ``target_uri`` for convenience; ``intact``,
        whether the source's SHA-1 digests match, or null if it declares none in Base32; and the
        record itself as ``version``, ``headers`` and ``block``.
    """
    responses = records.filter(lower(header("WARC-Type")) == "response").select(
        "version", "headers", coalesce("block", lit(b"")).alias("block")
    )
    parsed_page = map_chunks(_read_responses, col("block"), _PAGE_SCHEMA, MEGABYTE)
    sources = with_column_no_pushdown(
        responses.withColumn("page", parsed_page), "source", _describe_source()
    )

    source, page = col("source"), col("page")
    source_key = source["id"], source["uri"], source["block_digest"]
    conversion_id = when(
        page["text"].isNotNull(), record_id(lit("conversion"), *source_key)
    )
    with_conversion_id = sources.withColumn("conversion_id", conversion_id)
    stacked_cols = stack(
        lit(2),
        *(lit("metadata"), record_id(lit("metadata"), *source_key), _metadata_json()),
        *(lit("conversion"), col("conversion_id"), page["text"]),
    ).alias("warc_type", "record_id", "content")
    derived = with_conversion_id.select("source", "conversion_id", stacked_cols)

    is_metadata = col("warc_type") == "metadata"
    headers = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": source["date"],
        "WARC-Target-URI": source["uri"],
        "WARC-Refers-To": source["id"],
        "WARC-Concurrent-To": when(is_metadata, col("conversion_id")),
        "Content-Type": when(is_metadata, "application/json").otherwise(_PLAIN_TEXT),
    }
    return derived.filter(col("record_id").isNotNull()).select(
        "warc_type",
        "record_id",
        source["id"].alias("refers_to"),
        source["uri"].alias("target_uri"),
        _digests_match(source).alias("intact"),
        inline(array(new_record(headers, col("content")))),
    )


def _read_responses(blocks: pa.Array) -> pa.Array:
    return pa.array(list(map(read_response, python_values(blocks))), _PAGE_ARROW_TYPE)


def _describe_source() -> Column:
    return struct(
        header("WARC-Record-ID").alias("id"),
        header("WARC-Target-URI").alias("uri"),
        header("WARC-Date").alias("date"),
        header("WARC-Block-Digest").alias("stated_block_digest"),
        header("WARC-Payload-Digest").alias("stated_payload_digest"),
        length("block").alias("length"),
        digest(col("block")).alias("block_digest"),
        digest(substr("block", length("page.head") + 1)).alias("payload_digest"),
    )


def _digests_match(source: Column) -> Column:
    def digest_matches(field: str) -> Column:
        declared = upper(source[f"stated_{field}"])
        return when(
            declared.rlike("^SHA1:[A-Z2-7]{32}$"), declared == upper(source[field])
        )

    return least(digest_matches("block_digest"), digest_matches("payload_digest"))


def _metadata_json() -> Column:
    status = (
        regexp_extract("page.head", r"^\S+ +(\d{3})", 1).try_cast("int").alias("status")
    )
    intact = _digests_match(col("source")).alias("intact")
    integrity_cols = (
        "source.length",
        "source.block_digest",
        "source.payload_digest",
        intact,
    )
    return to_json(
        struct(
            struct("version", "headers", *integrity_cols).alias("warc"),
            struct(status, parse_headers(col("page.head")).alias("headers")).alias(
                "http"
            ),
            struct("page.title", "page.links", "page.problem", "conversion_id").alias(
                "page"
            ),
        )
    )
