"""Web archives: write pages as WARC records, read archives back and salvage damaged ones.

Archives are written by Spark's text writer, whose line separator is the blank
line pair that ends a record.  Pages with equal payloads are stored once: the
page with the largest id holds the payload, the others are ``revisit`` records
that refer to it.

The reader checks each record (version line, length, closing blank lines,
payload digest).  After a failed check it searches for the next place where a
valid record starts, goes on from there and reports the bytes in between as a
quarantined gap.  Compressed archives with one gzip member per record are read
the same way.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.llm.storage import stored

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_SCHEMA = ("path string, start long, length long, record_type string, record_id string, refers_to string, "
                 "target_uri string, payload_digest string, payload_bytes long, payload binary, problem string")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
MAX_HEADER_BYTES = 1_000_000
#: Largest payload and records per file of each size class, so that the payloads of a file stay within 256 MB.  Longer ones get a file each.
SIZE_CLASSES = [(1 << 16, 4096), (1 << 20, 256), (1 << 24, 16), (1 << 28, 1)]


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, the form that archives use."""
    digits = []
    for start in range(1, 41, 5):  # 5 hex digits hold 20 bits, which are 4 base32 digits
        bits = F.conv(F.substring(F.sha1(payload), start, 5), 16, 10).cast("int")
        digits += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*digits)


def shared_payloads(pages: DataFrame) -> DataFrame:
    """``sha1, response_id`` of each payload that several rows hold: the largest page id stores it."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha1(payload).alias("sha1"))
    shared = digests.groupBy("sha1").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
    return stored(shared.where("n > 1").drop("n"), "shared_payloads")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) as archive files below ``path``.

    A null ``html`` is an empty payload.  A null ``url`` leaves the target out;
    control characters in it are percent-encoded.  Rows that repeat a page id with an
    equal payload give a response each.  A row without a page id gets a random record
    id; it refers to the page with its payload if there is one.  Other columns are ignored.

    Pages of similar size share files, which keeps every file small enough to be read whole.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit("\r\n")), F.lit(""))
    shared = shared_payloads(pages)
    rows = pages.select("page_id", url.alias("url"), html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("sha1"))
    first = F.coalesce("response_id", "page_id")
    revisit = ~first.eqNullSafe(F.col("page_id"))
    own_id = F.coalesce(F.concat(F.lit("page:"), F.col("page_id").cast("string")), F.concat(F.lit("uuid:"), F.uuid()))
    head = F.lit(HTTP_HEAD)
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:"), own_id, F.lit(">\r\n"), F.col("url"),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            first.cast("string"), F.lit(">\r\n"))).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(F.encode("html", "UTF-8")),
        F.lit("\r\nPayload-Length: "), F.octet_length("html").cast("string"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(head) + F.when(revisit, 0).otherwise(F.octet_length("html"))).cast("string"), F.lit(END),
        head, F.when(revisit, "").otherwise(F.col("html")),
    )
    size_class = sum((F.octet_length("html") > largest).cast("int") for largest, _ in SIZE_CLASSES[:-1])
    found = [r[0] for r in rows.select(size_class).distinct().collect()]  # one number per class
    for at, i in enumerate(found or [0]):
        part = rows.where(size_class == i) if len(found) > 1 else rows
        records = part.join(shared, "sha1", "left").select(record.alias("value"))
        records.write.mode("append" if at else "error").options(lineSep=END, maxRecordsPerFile=SIZE_CLASSES[i][1]).text(path)


def _record_at(data: bytes, start: int) -> tuple[dict, int] | str:
    """The record that starts at ``start`` and its end, or why there is none."""
    if not VERSION.match(data, start):
        return "no version line"
    head_end = data.find(b"\r\n\r\n", start, start + MAX_HEADER_BYTES)
    if head_end < 0:
        return "unfinished header"
    fields = {}
    for line in data[start:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return "bad header line"
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return "bad length"
    begin, end = head_end + 4, head_end + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return "length does not fit"
    block = data[begin:end]
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if digest and kind != "revisit" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        return "digest does not fit"
    own = fields.get("payload-length", "")
    return {
        "record_type": kind, "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"), "payload_digest": digest or None,
        "payload_bytes": int(own) if kind == "revisit" and re.fullmatch("[0-9]{1,18}", own) else len(payload), "payload": payload,
    }, end + 4


def _member_at(data: bytes, start: int) -> tuple[bytes, int] | str:
    """The content of the gzip member that starts at ``start`` and the member's end, or why there is none."""
    unpack, plain, position = zlib.decompressobj(31), [], start
    try:
        while not unpack.eof and position < len(data):
            plain.append(unpack.decompress(data[position:position + 65_536]))
            position = min(position + 65_536, len(data))
    except zlib.error:
        return "bad gzip member"
    return (b"".join(plain), position - len(unpack.unused_data)) if unpack.eof else "unfinished gzip member"


def _rows_at(data: bytes, start: int) -> tuple[list[dict], int] | str:
    """What stands at ``start``, one record or all rows of a gzip member, and its end."""
    if not data.startswith(MEMBER, start):
        found = _record_at(data, start)
        return found if isinstance(found, str) else ([found[0] | {"start": start, "length": found[1] - start, "problem": None}], found[1])
    found = _member_at(data, start)
    if isinstance(found, str):
        return found
    # Places count compressed bytes: all rows begin with their member, and the first one stands for its length.
    return [row | {"start": start, "length": 0 if i else found[1] - start} for i, row in enumerate(salvage(found[0]))], found[1]


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of one archive with their place in it, and a row with ``problem`` for each gap."""
    line = member = -1  # the next version line and gzip member, each searched for once

    def next_start(position: int) -> int:
        nonlocal line, member
        if line <= position:
            found = VERSION.search(data, position + 1)
            line = found.start() if found else len(data)
        if member <= position:
            found = data.find(MEMBER, position + 1)
            member = found if found >= 0 else len(data)
        return min(line, member)

    position = 0
    while position < len(data):
        found, gap = _rows_at(data, position), position
        problem = found
        while isinstance(found, str) and (position := next_start(position)) < len(data):
            found = _rows_at(data, position)
        if position > gap:
            yield {"start": gap, "length": position - gap, "problem": problem}
        if not isinstance(found, str):
            yield from found[0]
            position = found[1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archive files below ``path``, one row each.

    A gap has a ``problem`` and no record fields.  A task holds one archive
    file at a time, so files should stay within about a gigabyte.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = {"start": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, types.get(name, pa.string())) for name in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append(row | {"path": name.as_py()})
                    size += row["length"]
                    if size > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, RECORD_SCHEMA)
