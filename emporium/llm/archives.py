"""Write pages as WARC archives and read archives back, damaged ones included.

Writing: one gzip member per record. Pages with equal payloads are stored once,
as the response of the largest page id; the others become revisit records that
refer to it and keep the payload's digest and length. Spark's text writer puts
the members into files, so any shared storage works and a lost executor's files
are written again.

Reading: each record must decompress, carry as many bytes as it declares and
match its digest. After a failed check the reader looks for the next gzip
member or version line that starts a valid record, goes on from there, and
reports the bytes between as a gap. ``recover`` keeps the records and a log of
the gaps, so that the damaged bytes can be found and looked into later.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from emporium.session import configure, run_folder

#: Records are written in groups of about a megabyte. Files are read whole, so they stay near 32 MB.
GROUP_BYTES = 1 << 20
GROUPS_PER_FILE = 32
GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
#: A gzip member ends with its length in four bytes, low byte first: the last is zero below 16 MiB.
MEMBER_BYTES = (1 << 24) - 1
BATCH_BYTES = 8 << 20
STEP_BYTES = 1 << 14

FOUND = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
    ("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
FOUND_DDL = ("path string, offset long, length long, problem string, page_id long, record_type string, url string, "
             "payload_digest string, payload_bytes long, refers_to long, payload binary")


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32: four groups of 40 bits, eight digits each."""
    digest = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit holds no payload but tells its length."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{digest}", f"Payload-Length: {len(payload)}", "Content-Type: text/html"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = payload if refers_to is None else b""
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def compressed(data: bytes) -> bytes:
    """``data`` as gzip members; a record of 16 MiB or more takes several."""
    out = []
    for at in range(0, len(data), MEMBER_BYTES):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        out += [packer.compress(data[at:at + MEMBER_BYTES]), packer.flush()]
    return b"".join(out)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of compressed records, each record without its last byte but with it between neighbours."""
    group = lambda held: pa.record_batch([pa.array([b"\0".join(held)], pa.binary())], ["members"])
    held, size = [], 0
    for batch in batches:
        columns = [batch.column(name) for name in ("page_id", "url", "payload", "digest", "refers_to")]
        for row in range(batch.num_rows):
            page_id, url, payload, digest, refers_to = (c[row].as_py() for c in columns)
            held.append(compressed(record(page_id, url, payload, digest, refers_to))[:-1])
            size += len(held[-1])
            if size >= GROUP_BYTES:
                yield group(held)
                held, size = [], 0
    if held:
        yield group(held)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html; null html: empty payload) as compressed WARC files under ``path``."""
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    ready = pages.select("page_id", "url", payload.alias("payload"), sha1_base32(payload).alias("digest"))
    # Only digests that repeat are joined: mostly few, so Spark can send them to the pages.
    ready.groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "digest", "last").write.parquet(f"{path}-repeats")
    repeats = spark.read.parquet(f"{path}-repeats")
    typed = ready.join(repeats, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("last") > F.col("page_id"), F.col("last")).alias("refers_to"))
    # The separator the writer adds is the zero byte that every member ends with.
    typed.mapInArrow(_packed, "members binary").select(F.col("members").cast("string").alias("value")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", GROUPS_PER_FILE).text(path)


def _parsed(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, body and length of the record at ``at``; None if it isn't whole."""
    end = data.find(b"\r\n\r\n", at) if data.startswith(VERSION, at) else -1
    if end < 0:
        return None
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdigit():
        return None
    stop = end + 4 + int(headers["content-length"])
    return (headers, data[end + 4:stop], stop + 4 - at) if data[stop:stop + 4] == b"\r\n\r\n" else None


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Content and length of the gzip member at ``at``; None if it is damaged.

    The file is fed in steps, so that no member costs a copy of all that follows it.
    """
    unpacker, content, fed = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and fed < len(data):
            step = data[fed:fed + STEP_BYTES]
            content.append(unpacker.decompress(step))
            fed += len(step)
    except zlib.error:
        return None
    return (b"".join(content), fed - len(unpacker.unused_data) - at) if unpacker.eof else None


def _record_at(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """The valid record at ``at`` and its length in the file: plain, or in one or more gzip members."""
    if data.startswith(VERSION, at):
        found = _parsed(data, at)
        stored = found and found[2]
    elif data.startswith(GZIP, at):
        content, stored, found = b"", 0, None
        while found is None and (more := _member(data, at + stored)):
            content, stored = content + more[0], stored + more[1]
            found = _parsed(content)
            if found is None and len(more[0]) < MEMBER_BYTES:
                return None
    else:
        return None
    if not found:
        return None
    headers, body, _ = found
    digest = headers.get("warc-payload-digest", "")
    whole = headers.get("warc-type") == "revisit" or not digest.startswith("sha1:") or (
        base64.b32encode(hashlib.sha1(body).digest()).decode() == digest[5:])
    return (headers, body, stored) if whole else None


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(offset, length, headers, body) of each record and gap in ``data``, in order; a gap has no headers."""
    at, gap = 0, None
    while at < len(data):
        found = _record_at(data, at)
        if found:
            if gap is not None:
                yield gap, at - gap, None, b""
            yield at, found[2], found[0], found[1]
            at, gap = at + found[2], None
            continue
        gap = at if gap is None else gap
        starts = [x for x in (data.find(GZIP, at + 1), data.find(VERSION, at + 1)) if x >= 0]
        at = min(starts, default=len(data))
    if gap is not None:
        yield gap, len(data) - gap, None, b""


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(path: str, data: bytes) -> Iterator[tuple]:
        for offset, length, headers, body in salvage(data):
            if headers is None:
                yield path, offset, length, "no valid record", None, None, None, None, None, None, None
                continue
            size = headers.get("payload-length", "")
            yield (path, offset, length, None, _page(headers.get("warc-record-id")), headers.get("warc-type"),
                   headers.get("warc-target-uri"), headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                   int(size) if size.isdigit() else len(body), _page(headers.get("warc-refers-to")), body)

    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        columns = zip(*held) if held else [[]] * len(FOUND)
        return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, FOUND)], schema=FOUND)

    for batch in batches:
        held, size = [], 0
        for row in range(batch.num_rows):
            for found in rows(batch.column("path")[row].as_py(), batch.column("content")[row].as_py()):
                held.append(found)
                size += 200 + len(found[-1] or b"")
                if size >= BATCH_BYTES:
                    yield batch_of(held)
                    held, size = [], 0
        yield batch_of(held)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and gap of the WARC files under ``path``, compressed or plain.

    A gap has a ``problem`` and only its path, offset and length in bytes.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read, FOUND_DDL)


def recover(found: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write what :func:`read_archives` found to ``path`` in one pass; return the records and the log of gaps.

    The log has a gap's file, offset, length and problem. It is empty if nothing was damaged."""
    gap = F.col("problem").isNotNull()
    found.withColumn("quarantined", gap).write.partitionBy("quarantined").parquet(path)
    # The schema is given, since an empty table has no files to take it from.
    kept = found.sparkSession.read.schema(found.schema.add("quarantined", BooleanType())).parquet(path)
    return (kept.where(~F.col("quarantined")).drop("quarantined", "problem"),
            kept.where("quarantined").select("path", "offset", "length", "problem"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and describe each page's record.

    Every row has a record of its own, also if ids repeat. Gaps are logged beside the archives."""
    configure(spark)
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html"), path)
    records, _ = recover(read_archives(spark, path).drop("payload"), f"{path}-found")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
