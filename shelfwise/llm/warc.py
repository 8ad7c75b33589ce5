"""Write pages to WARC archives and read them back, recovering records from corrupt files.

All file I/O goes through Spark, so any Spark-supported file system works and failed tasks leave no
partial output. Each task loads one archive at a time, so archives must be under 2 GB.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.batches import SLICE_BYTES, Results, map_slices
from shelfwise.llm.columns import null_to_empty
from shelfwise.llm.warc_format import (
    Gap,
    Record,
    format_record,
    gzip_member,
    recover_records,
)
from shelfwise.operators.joins import lookup
from shelfwise.sources.storage import Folder, materialize

# WARC 1.1 profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "gap_reason": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: Folder,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 10_000,
    level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write pages to ``.warc.gz`` files in a new folder, with one record and gzip member per page.

    The payload is the UTF-8 encoded ``html``, or empty if it is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is stored as
    a response and the rest as revisit records that refer to it. A null ``page_id`` sorts lowest,
    and rows tied for the largest ID are all stored as responses.

    Duplicate rows each get a record. Whitespace in ``url`` is percent-encoded, a null ``url`` is
    omitted from the header, and other columns are ignored. Pages are never truncated, and empty
    input produces no records. ``level`` is the gzip compression level, and ``captured_at`` defaults
    to the current time.
    """
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize(batch: pa.RecordBatch) -> Results:
        members = (
            gzip_member(_format_page_record(page, date), level)
            for page in batch.to_pylist()
        )
        return {"member": [_strip_trailing_zero(member) for member in members]}

    records = _plan_records(pages, min_revisit_bytes)
    members = map_slices(records, serialize, "member binary", "payload")
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder.path, "none", lineSep="\0"
    )
    for path in folder.glob("part-*.txt"):
        archive = Folder(folder.spark, path.removesuffix(".txt") + ".warc.gz")
        Folder(folder.spark, path).rename_to(archive)


def scan_archives(folder: Folder, payloads: bool = True) -> DataFrame:
    """Recursively scan plain or gzipped archives, returning one row per valid record or gap.

    ``file``, ``offset`` and ``length`` give each entry's location. For gaps, the only other
    non-null column is ``gap_reason``. ``payload_digest`` is the hex SHA-1 of the payload as read,
    and is null for revisit records. If ``payloads`` is false, the ``payload`` column is omitted.
    Empty folders and empty files produce no rows.
    """
    schema = (
        ENTRY_SCHEMA
        if payloads
        else ENTRY_SCHEMA.remove(ENTRY_SCHEMA.get_field_index("payload"))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for item in recover_records(content.as_py()):
                    rows.append(_build_entry(path, item))
                    buffered_bytes += rows[-1].get("payload_bytes", 0) + 512
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = folder.spark.read.load(folder.path, "binaryFile", recursiveFileLookup=True)
    entries = files.select("path", "content").mapInArrow(
        scan_partition, from_arrow_schema(schema)
    )
    return entries.withColumn("page_id", col("page_id").try_cast("long"))


def read_archives(
    folder: Folder, quarantine: Folder | None = None, payloads: bool = True
) -> DataFrame:
    """Read all recoverable records and resolve revisit records to their original payloads.

    Returns the record columns of :func:`scan_archives` plus ``refers_to``, the ``page_id`` of the
    response a revisit refers to. If that response is missing, ``refers_to`` and the payload columns
    are null. If ``quarantine`` is given, gaps are written as a table to that new folder.
    """
    entries = materialize(scan_archives(folder, payloads), "records")
    if quarantine:
        gaps = entries.where("gap_reason IS NOT NULL")
        quarantine.write(gaps.select("file", "offset", "length", "gap_reason"))
    records = entries.where("gap_reason IS NULL").drop("gap_reason")

    payload_cols = [name for name in PAYLOAD_COLUMNS if name in records.columns]
    non_revisits = records.where("record_type != 'revisit'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    originals = (
        non_revisits.selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
        )
        .join(
            revisits.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved_revisits = lookup(revisits, originals, ["refers_to_record"], "left")
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign record IDs and replace duplicate payloads with the original response's record ID."""
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        unhex(sha1(payload)).alias("digest"),
    )
    duplicates = (
        hashed_pages.where(col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    return lookup(
        hashed_pages, materialize(duplicates, "payloads"), ["digest", "size"], "left"
    ).select(
        "page_id",
        "url",
        "size",
        "digest",
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and payload digest, stable across task retries."""
    hex_digest = md5(concat_ws("/", col(page_id_col).cast("string"), F.hex("digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_page_record(page: dict, date: str) -> bytes:
    url = page["url"] and _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"]
    )
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": page["refers_to"] and REVISIT_PROFILE,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(fields, HTTP_HEADER % page["size"] + (page["payload"] or b""))


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer adds back as the separator.

    The last byte is the most significant byte of the uncompressed size. It is nonzero for content
    of 16 MB or more, in which case an empty member is appended to provide a trailing zero.
    """
    return (member + gzip_member(b"", 0) if member[-1] else member)[:-1]


def _build_entry(path: str, item: Record | Gap) -> dict:
    entry = {"file": path, "offset": item.start, "length": item.end - item.start}
    if isinstance(item, Gap):
        return entry | {"gap_reason": item.reason}
    entry |= {
        "record_type": item.fields["warc-type"],
        "record_id": item.fields["warc-record-id"],
        "refers_to_record": item.fields.get("warc-refers-to"),
        "page_id": item.fields.get("warc-page-id"),
        "url": item.fields.get("warc-target-uri"),
        "date": item.fields["warc-date"],
    }
    if entry["record_type"] != "revisit":
        payload = item.payload
        digest = hashlib.sha1(payload).hexdigest()
        entry |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    return entry
