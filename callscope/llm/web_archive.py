"""Writes pages to web archives in the WARC format, and reads archives back even where they are damaged.

Each record is a gzip member of its own. A page whose payload an earlier page already has becomes a revisit record,
which names that page instead of repeating the payload.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.sources.tables import keep, work_root

LEAST_SHARED_BYTES = 100
RECORDS_PER_ARCHIVE = 2_000
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
MEMBER_START = re.compile(rb"\x1f\x8b\x08")
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
BREAK = b"\r\n\r\n"


def build_record(page: dict, date: str) -> bytes:
    """One WARC record whose block is an HTTP response; a revisit has only its header."""
    payload = page["payload"] or b""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload)) + BREAK
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['id']}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}"}
    if page["url"] is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + BREAK


def build_members(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                members = []
                for page in batch.slice(start, 500).to_pylist():
                    packer = zlib.compressobj(5, wbits=31)
                    members.append(packer.compress(build_record(page, date)) + packer.flush())
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])
    return run


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", date: str = "2026-01-01T00:00:00Z") -> None:
    """Writes one record for each page to gzipped WARC files in the folder `path`, which must not exist yet.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id keeps the payload. A null page
    has an empty payload, and a null url is left out of its record. Ids should be unique and not null.
    """
    pages = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                         F.encode(html_column, "UTF-8").alias("payload"))
    digests = pages.where(F.length("payload") >= LEAST_SHARED_BYTES).select("id", F.sha2("payload", 256).alias("digest"))
    digests = keep(digests, "digests")
    shared = keep(digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"), "shared")
    revisits = keep(digests.join(shared, "digest").where("id > refers_to").select("id", "refers_to").distinct(),
                    "revisits")
    members = pages.join(revisits, "id", "left").mapInArrow(build_members(date), "member binary")
    # The text sink writes a string's bytes as they are, and a separator after each. A member ends with the highest
    # byte of its record's size, which is zero below 16 MB, so a zero separator takes its place.
    last = F.substring("member", -1, 1) == F.lit(b"\0")
    member = F.when(last, F.expr("substring(member, 1, length(member) - 1)")).otherwise(F.col("member"))
    (members.select(member.cast("string").alias("value")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at `at`, and the byte after it. Raises ValueError if any check fails."""
    head_end = data.find(BREAK, at)
    if not data.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n"), at) or head_end < 0:
        raise ValueError("no record header")
    fields = fields_of(data[at:head_end])
    size = fields.get("content-length", "")
    if not size.isdigit():
        raise ValueError("no content length")
    start = head_end + len(BREAK)
    end = start + int(size)
    if data[end:end + len(BREAK)] != BREAK:
        raise ValueError("record does not end where it should")
    http, _, payload = data[start:end].partition(BREAK)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if kind == "response" and digest and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("payload does not match its digest")
    full = fields_of(http).get("content-length", "") if kind == "revisit" else ""
    return {"record_id": fields.get("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest or None,
            "payload_bytes": int(full) if full.isdigit() else len(payload), "payload": payload}, end + len(BREAK)


def fields_of(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def unpack(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at `at` holds, the byte after it, and what is wrong with it.

    Of a damaged member, that is all before the damage and where unpacking stopped.
    """
    unpacker = zlib.decompressobj(wbits=31)
    parts, block = [], at
    while not unpacker.eof and block < len(data):
        packed, before = data[block:block + 65536], unpacker.copy()
        try:
            parts.append(unpacker.decompress(packed))
        except zlib.error as error:
            for i in range(len(packed)):
                try:
                    parts.append(before.decompress(packed[i:i + 1]))
                except zlib.error:
                    break
            return b"".join(parts), block + i, f"damaged member: {error}"
        block += len(packed)
    return b"".join(parts), block - len(unpacker.unused_data), None if unpacker.eof else "member is cut short"


def read_member(data: bytes, at: int) -> tuple[list[dict], int, str | None]:
    """The sound records at `at`, packed or plain, with a row for each gap between them; the byte after them; and what
    is wrong with the packing. Raises ValueError if there is no sound record."""
    if not data.startswith(b"\x1f\x8b", at):
        record, end = parse_record(data, at)
        return [record], end, None
    inside, end, damage = unpack(data, at)
    rows, place, problem, sound = [], 0, None, False
    while place < len(inside):
        try:
            record, place = parse_record(inside, place)
        except ValueError as error:
            if problem is None:
                problem = str(error)
                rows.append({"problem": problem})
            found = VERSION_LINE.search(inside, place + 1)
            place = found.start() if found else len(inside)
            continue
        rows.append(record)
        problem, sound = None, True
    if not sound:
        raise ValueError(damage or problem or "empty member")
    if damage and problem is not None:
        rows.pop()  # the record that the damage cut off
    return rows, end, damage


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive with their place, and a row with `problem` for each gap between them.

    Records packed together, and gaps between them, have the place of their member.
    """
    at, gap, problem, held = 0, None, None, []

    def close(end: int) -> Iterator[dict]:
        for row in [*held, {"problem": problem}]:
            yield row | {"offset": gap, "length": end - gap}

    while at < len(data):
        stop = at
        try:
            rows, end, damage = read_member(data, at)
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
        else:
            if gap is not None:
                yield from close(at)
                gap, held = None, []
            if damage is None:
                for row in rows:
                    yield row | {"offset": at, "length": end - at}
                at = end
                continue
            gap, problem, held, stop = at, damage, rows, end
        # Up to where unpacking stopped, plain records can be those just read; only another member can start there.
        found = MEMBER_START.search(data, at + 1, stop + 2) or RECORD_START.search(data, max(at + 1, stop))
        at = found.start() if found else len(data)
    if gap is not None:
        yield from close(len(data))


RECORDS = ("archive string, offset long, length long, problem string, record_id string, record_type string, url string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in a folder, in the columns of RECORDS.

    Where a check fails (packing, header, length, digest), reading goes on at the next place where a sound record
    starts. The bytes between are reported in a row that has only archive, offset, length and problem.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    table = spark.createDataFrame([], RECORDS).schema
    schema = to_arrow_schema(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows: list[dict] = []
                for row in salvage(content.as_py()):
                    rows.append(row | {"archive": name.as_py()} | ({} if with_payload else {"payload": None}))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, table)


def archive_pages(spark, root: str) -> DataFrame:
    """Archives all stored pages, reads the archives back, and lists what each page's record holds."""
    path = work_root(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    number = "[0-9-]+"
    return read_archives(spark, path, with_payload=False).where("problem IS NULL").select(
        F.regexp_extract("record_id", number, 0).cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.when(F.col("refers_to").isNotNull(), F.regexp_extract("refers_to", number, 0)).cast("long")
        .alias("refers_to"))
