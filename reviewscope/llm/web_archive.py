"""WARC archives: a writer for page tables and a reader that salvages damaged files.

The writer stores each page as a record. Pages with equal payloads are stored
once, as the ``response`` of the smallest page id; the others become
``revisit`` records that refer to it. Every record carries digests.

The reader checks each record's framing and digest. After a failed check it
searches for the next version line or compressed member that passes, goes on
from there and reports the skipped bytes as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.tables import stored, table
from reviewscope.session import checkpoint_dir

#: Smaller payloads are always stored in full.
LEAST_REVISIT_BYTES = 100
#: Most bytes of an archive file, unless a single record is longer; a task reads a file whole.
ARCHIVE_BYTES = 24 << 20
#: Records of an archive file: as many as fit if all are as long as the longest.
RECORDS_PER_FILE = (4096, 512, 64, 8, 1)
#: More than a record's headers take, apart from its URL.
HEADER_BYTES = 1000

_END = "\r\n\r\n"
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_CHUNK = 1 << 16

READ_TYPE = (
    "archive string, kind string, offset bigint, length bigint, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary, reason string"
)


def write_archives(pages: DataFrame, path: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``page_id``, ``url`` and ``html`` of each page as a WARC record below ``path``.

    ``date`` is the records' WARC-Date. A null html is an empty payload, a null
    url an empty target, a null page id an empty name; rows that share the
    smallest id of a payload are all responses. An empty table gives an empty
    archive.

    Pages of similar length are written together, so that a fixed number of
    records keeps each file within ``archive_bytes``.
    """
    payload, url = F.coalesce(F.col("html"), F.lit("")), F.coalesce(F.col("url"), F.lit(""))
    length = F.octet_length(payload).cast("bigint") + 3 * F.octet_length(url) + HEADER_BYTES
    fitting = F.coalesce(*[F.when(length * count <= archive_bytes, count) for count in RECORDS_PER_FILE], F.lit(1))
    hashed = pages.select("page_id", url.alias("url"), payload.alias("payload"), fitting.alias("per_file")).select(
        "*", F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest")
    )
    payloads = stored(
        hashed.groupBy("digest", "size").agg(
            F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.bit_or("per_file").alias("per_file")
        ),
        "payloads",
    )
    occurring = payloads.agg(F.bit_or("per_file")).first()[0] or RECORDS_PER_FILE[0]  # counts are single bits
    # stored, so that its real size decides how it is joined: a small table leaves the payloads where they are
    shared = stored(
        payloads.where((F.col("copies") > 1) & (F.col("size") >= LEAST_REVISIT_BYTES)).select("digest", "first_id"), "shared"
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(_END)
    )
    blocks = hashed.join(shared, "digest", "left").select(
        "*", revisit.alias("revisit"), F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))).alias("block")
    )
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    headers = {
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": name(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2("block", 256)),
        "WARC-Refers-To": F.when(F.col("revisit"), name(F.col("first_id"))),
        "WARC-Profile": F.when(
            F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{key}: "), value) for key, value in headers.items()]  # null without a value, and left out
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_END), F.col("block"))
    mode = "errorifexists"
    for count in RECORDS_PER_FILE:
        if count & occurring:
            alike = blocks.where(F.col("per_file") == count).select(record.alias("record"))
            alike.write.mode(mode).option("lineSep", _END).option("maxRecordsPerFile", count).text(path)
            mode = "append"


def _record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record whose version line is at ``at`` and the offset after it, or why there is none."""
    head_end = data.find(b"\r\n\r\n", at)
    if not _START.match(data, at) or data[at : at + 4] != b"WARC" or head_end < 0:
        return "no record header"
    fields = {}
    for line in data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]:
        key, colon, value = line.partition(":")
        if not colon:
            return "broken header line"
        fields[key.strip().lower()] = value.strip()
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", length):
        return "no content length"
    start = head_end + 4
    end = start + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return "record does not end where its length says"
    block = data[start:end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest[7:] != hashlib.sha256(block).hexdigest():
        return "block digest differs"
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    full = re.search(rb"(?i)\ncontent-length:[ \t]*([0-9]{1,15})", http)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": (int(full[1]) if full else None) if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:")
        if revisit
        else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }, end + 4


def _member(data: bytes, at: int) -> tuple[Iterator[dict], int] | str:
    """The records and gaps in the compressed member at ``at`` and the offset after it, or why it has no record."""
    inflate, out, end = zlib.decompressobj(31), [], at
    try:
        while not inflate.eof:
            if end >= len(data):
                return "compressed member is cut off"
            out.append(inflate.decompress(data[end : end + _CHUNK]))
            end = min(end + _CHUNK, len(data))
    except zlib.error:
        return "compressed member is damaged"
    rows, first = salvage(b"".join(out)), []
    for row in rows:
        first.append(row)
        if row["kind"] == "record":
            return chain(first, rows), end - len(inflate.unused_data)
    return first[0]["reason"] if first else "no record header"


def salvage(data: bytes) -> Iterator[dict]:
    """Every intact record of an archive's bytes, and every gap between them, in order.

    What lies in a compressed member has the offset and length of the member.
    """
    at, gap, reason = 0, None, None
    while at < len(data):
        compressed = data[at : at + 3] == b"\x1f\x8b\x08"
        found = _member(data, at) if compressed else _record(data, at)
        if isinstance(found, str):
            if gap is None:
                gap, reason = at, found
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"kind": "gap", "offset": gap, "length": at - gap, "reason": reason}
            gap = None
        rows, end = found
        for row in rows if compressed else [{"kind": "record", **rows}]:
            yield {**row, "offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"kind": "gap", "offset": gap, "length": at - gap, "reason": reason}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records (``kind`` is ``record``) and quarantined byte ranges (``gap``) of the archives at ``path``.

    Plain and compressed archives are read, whether a compressed member holds
    one record or many. Offsets and lengths are in bytes of the file; all that
    lies in a compressed member has those of the member. A revisit has no payload; its size and digest are
    those of the payload that it stands for.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in map(str.split, READ_TYPE.split(", "))]
        )
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"archive": archive.as_py(), **row})
                    held += len(row.get("payload") or b"")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(read, READ_TYPE)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list each page's record."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/llm/archives-{spark.sql('select uuid()').first()[0]}"
    write_archives(table(spark, data_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")
    return read_archives(spark, path).where("kind = 'record'").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
