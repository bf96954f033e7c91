"""Read and write web pages as WARC archives with one gzip member per record."""

import io
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    raise_error,
    regexp_replace,
    sha2,
    substring_index,
    when,
)

from plyflow.filesystem import Location
from plyflow.llm.frames import enrich_from_lookup, materialize, text_bytes
from plyflow.llm.warc_format import (
    CorruptArchiveError,
    compress_record,
    empty_gzip_member,
    read_records,
)
from plyflow.llm.workers import map_rows, batch_by_size

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to string, page_id string, url string, "
    "date string, payload_digest string, payload binary, verified boolean, error string"
)

# WARC headers that populate the columns record_type through payload_digest. The page id is a custom extension.
_COLUMN_HEADERS = [
    "type",
    "record-id",
    "refers-to",
    "page-id",
    "target-uri",
    "date",
    "payload-digest",
]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_CHUNKS_PER_FILE = 64


def write_warc(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    file_bytes: int = 32 << 20,
    level: int = 6,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``.warc.gz`` files in ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response, and the rest as revisit records that reference it and omit the payload. ``date`` is the crawl timestamp.
    Files are about ``file_bytes`` in size and are committed by Spark, so executor loss leaves no partial files.

    A null ``html`` or ``url`` is written as empty. Spaces and control characters in URLs are percent-encoded. Null ids
    sort last, and duplicate rows produce duplicate records. Payloads are never truncated, other columns are ignored,
    and empty input produces no records.
    """
    payload = text_bytes("html")
    join_keys = {"page_id": col("page_id"), "digest": col("digest")}
    records_df = pages.select(
        col("page_id").cast("long"),
        sha2(payload, 256).alias("digest"),
        length(payload).alias("size"),
        text_bytes("url").alias("url"),
        payload.alias("payload"),
    )
    # Find originals using only digests, then join back by page, so duplicate payloads are not shuffled to one task.
    # Deduplicate before joining on digest: Spark would not split a skewed partition if an aggregation followed.
    digests_df = materialize(
        records_df.filter(col("size") >= min_revisit_bytes)
        .select(*join_keys)
        .distinct()
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    )
    revisits_df = digests_df.join(
        materialize(originals_df.filter("pages > 1")), "digest"
    ).filter("NOT page_id <=> original")
    records_df = enrich_from_lookup(
        records_df,
        materialize(revisits_df),
        join_keys,
        lambda lookup: {"original": lookup["original"]},
    )
    fields_df = records_df.select(
        _record_id(col("page_id")),
        when(col("original").isNotNull(), _record_id(col("original"))),
        *join_keys,
        "size",
        "url",
        when(col("original").isNull(), col("payload")),
    ).toDF("record_id", "refers_to", *join_keys, "size", "url", "payload")
    chunks_df = map_rows(
        fields_df,
        partial(_compress_records, date, level, file_bytes // _CHUNKS_PER_FILE),
        "chunk binary",
    )
    chunks_df.select(col("chunk").cast("string")).write.option(
        "maxRecordsPerFile", _CHUNKS_PER_FILE
    ).text(output_dir, compression="none", lineSep="\0")
    output_location = Location(pages.sparkSession, output_dir)
    for name in output_location.names():
        (output_location / name).rename_to(
            output_location / f"{name.removesuffix('.txt')}.warc.gz"
        )


def read_warc(
    spark: SparkSession, path: str, stream_threshold: int = 128 << 20
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path`` into a DataFrame with one ``RECORD_SCHEMA`` row per record.

    Each file is read sequentially by a single task. ``verified`` indicates whether the record's digests match its
    content, and is null if it declares none. If a file's framing is corrupt, the records read so far are followed by
    one row with only ``file`` and ``error`` set. Spark loads files of up to ``stream_threshold`` bytes; larger files
    are streamed through Arrow's filesystem API.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    small_files_df = files_df.filter(col("length") <= stream_threshold).select(
        "path", "content"
    )
    large_files_df = files_df.filter(col("length") > stream_threshold).select(
        "path", lit(None).cast("binary")
    )
    return map_rows(
        small_files_df.union(large_files_df), _read, RECORD_SCHEMA
    ).withColumn("page_id", col("page_id").try_cast("long"))


def list_pages(records: DataFrame) -> DataFrame:
    """List responses and revisits with their full payload size and digest, resolving revisits to their original page.

    Fails if any record is corrupt. A revisit whose response is missing has null ``payload_bytes`` and ``refers_to``.
    """
    error = coalesce(
        "error",
        when(~col("verified"), concat(lit("wrong digest at offset "), "offset")),
    )
    record_type = when(error.isNull(), col("record_type")).otherwise(
        raise_error(concat_ws(": ", "file", error))
    )
    pages_df = materialize(
        records.select(
            "page_id",
            length("payload").cast("long").alias("payload_bytes"),
            substring_index("payload_digest", ":", -1).alias("payload_digest"),
            record_type.alias("record_type"),
            coalesce(
                when(col("record_type") == REVISIT, col("refers_to")), "record_id"
            ).alias("response"),
        )
    ).filter(col("record_type").isin(RESPONSE, REVISIT))
    is_revisit = col("record_type") == REVISIT
    responses = pages_df.filter(~is_revisit).groupBy("response")
    responses = materialize(
        responses.agg(
            F.min("page_id").alias("page_id"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    revisits_df = enrich_from_lookup(
        pages_df.filter(is_revisit),
        responses,
        {"response": col("response")},
        lambda response: {
            "payload_bytes": response["payload_bytes"],
            "refers_to": response["page_id"],
        },
    )
    return revisits_df.unionByName(
        pages_df.filter(~is_revisit), allowMissingColumns=True
    ).drop("response")


def _record_id(page_id: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(":", page_id, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _compress_records(
    date: str, level: int, chunk_bytes: int, records: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield chunks of gzip members without the final zero byte, which Spark's text writer restores as ``lineSep``.

    That byte is the most significant byte of the last member's uncompressed size. It is nonzero only for records of
    16 MiB or more, in which case an empty member is appended.
    """
    members = (
        compress_record(
            {
                "WARC-Type": REVISIT if refers_to else RESPONSE,
                "WARC-Record-ID": record_id,
                "WARC-Date": date,
                "WARC-Target-URI": _INVALID_URI_CHARS.sub(
                    lambda match: quote(match[0]), url.decode(errors="replace")
                ),
                "WARC-Page-ID": page_id,
                "WARC-Profile": refers_to and _REVISIT_PROFILE,
                "WARC-Refers-To": refers_to,
                "WARC-Payload-Digest": f"sha256:{digest}",
                "Content-Type": "application/http; msgtype=response",
            },
            _HTTP_HEAD % size + (payload or b""),
            level,
        )
        for record_id, refers_to, page_id, digest, size, url, payload in records
    )
    for chunk in map(b"".join, batch_by_size(members, limit=chunk_bytes)):
        yield ((chunk + empty_gzip_member() if chunk[-1] else chunk)[:-1],)


def _read(files: Iterator[tuple]) -> Iterator[tuple]:
    for path, content in files:
        with (
            _open_input_stream(path) if content is None else io.BytesIO(content)
        ) as stream:
            try:
                for record in read_records(stream):
                    headers = (
                        record.headers.get(f"warc-{name}") for name in _COLUMN_HEADERS
                    )
                    yield path, record.offset, *headers, record.payload, record.digests_match(), None
            except CorruptArchiveError as error:
                yield path, None, *[None] * len(_COLUMN_HEADERS), None, None, str(error)


def _open_input_stream(uri: str):
    filesystem, path = fs.FileSystem.from_uri(quote(uri, safe=":/@"))
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 22)
