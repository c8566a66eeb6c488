"""Web archives: pages written as WARC records and read back, with segments reassembled.

Records go through Spark's own text writer, so archives are committed like any other
output and can lie on any storage that Spark reaches. Long records are split: the first
segment is the response, later ones are continuation records that name it as their origin.
HTTP bodies use chunked transfer framing. A payload that another page holds too is stored
once, with the page of the largest id; the other pages become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 16_384
SEGMENT_BYTES = 65_536
FILE_BYTES = 16_000_000


def _cuts(data: bytes, size: int) -> list[int]:
    """Cut points about every ``size`` bytes that leave UTF-8 characters whole."""
    cuts = [0]
    while len(data) - cuts[-1] > size:
        at = cuts[-1] + size
        while at > cuts[-1] + 1 and data[at] & 0xC0 == 0x80:
            at -= 1
        cuts.append(at)
    return [*cuts, len(data)]


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    cuts = _cuts(payload, size)
    parts = [b"%x\r\n%s\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
    return b"".join(parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Payload of a body in chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if len(body) < line + 4 + size:
            raise ValueError("a chunk ends before its stated length")
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(kind: str, record_id: str, fields: dict[str, object], block: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z", **fields, "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_records(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page: a response with its continuations, or a revisit."""
    own = f"urn:page:{page_id}"
    target = None if url is None else "".join(c for c in url if c not in "\r\n")
    fields = {"WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield _record("revisit", own, fields | {"WARC-Refers-To": f"<urn:page:{refers_to}>"}, http + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    cuts = _cuts(block, SEGMENT_BYTES)
    if len(cuts) == 2:
        yield _record("response", own, fields, block)
        return
    for n, (a, b) in enumerate(zip(cuts, cuts[1:]), 1):
        if n == 1:
            yield _record("response", own, fields | {"WARC-Segment-Number": 1}, block[a:b])
        else:
            total = len(block) if b == len(block) else None
            yield _record(
                "continuation", f"{own}:{n}",
                {"WARC-Segment-Number": n, "WARC-Segment-Origin-ID": f"<{own}>", "WARC-Segment-Total-Length": total}, block[a:b],
            )


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzip-compressed WARC files to the new folder ``folder``.

    Among pages with equal payloads of at least ``min_revisit_bytes`` bytes, the largest
    ``page_id`` keeps the payload. A null html is an empty payload.
    """
    html = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumn("sha", F.sha1("html"))
    groups = (
        html.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha")
        .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    size = html.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    planned = html.join(groups, "sha", "left").select(
        "page_id", "url", "html", "sha", F.when(F.col("keeper") != F.col("page_id"), F.col("keeper")).alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[str] = []
            held = 0
            for page, url, text, sha, refers in zip(*(batch.column(i) for i in range(5))):
                digest = base64.b32encode(bytes.fromhex(sha.as_py())).decode()
                for record in page_records(page.as_py(), url.as_py(), text.as_py().encode(), digest, refers.as_py()):
                    out.append(record[:-1].decode())  # the writer adds the last line feed
                    held += len(record)
                if held > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])

    planned.repartition(int(size // FILE_BYTES) + 4).mapInArrow(run, "value string").write.option("compression", "gzip").text(folder)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError("not a WARC record")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = int(fields["content-length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def unpacked(data: bytes) -> Iterator[bytes]:
    """Content of each gzip member of a file, one after another; an uncompressed file is returned as it is."""
    if data[:2] != b"\x1f\x8b":
        yield data
        return
    at = 0
    while at < len(data):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(data):
                raise ValueError("a compressed archive ends too early")
            piece = data[at : at + SEGMENT_BYTES]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(parts)


_SEGMENTS = "origin string, number int, total long, type string, digest string, refers_to string, block binary"


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every record below ``folder`` as a row; ``number`` is null for records in one piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                held = 0
                for f, block in itertools.chain.from_iterable(map(parse_records, unpacked(content.as_py()))):
                    bare = lambda name: f[name].strip("<>") if name in f else None
                    number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
                    digest = f.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    rows.append((
                        bare("warc-segment-origin-id") or bare("warc-record-id"), number and int(number), total and int(total),
                        f["warc-type"], digest, bare("warc-refers-to"), block,
                    ))
                    held += len(block)
                    if held > 4_000_000:
                        yield _segment_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _segment_batch(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, _SEGMENTS)


def _segment_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    names = ["origin", "number", "total", "type", "digest", "refers_to", "block"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def reassemble(segments: DataFrame) -> DataFrame:
    """One row per record: segments grouped by origin, in order of their number, with a verified total length.

    A record with a missing or surplus segment fails the job instead of giving a damaged payload.
    """
    whole = segments.where("number is null").select("origin", "type", "digest", "refers_to", "block")
    parts = segments.where("number is not null").groupBy("origin").agg(
        F.max(F.when(F.col("number") == 1, F.struct("type", "digest", "refers_to"))).alias("first"),
        F.max("total").alias("total"), F.max("number").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("blocks"),
    )
    block = F.aggregate(F.col("blocks.block"), F.lit(b""), lambda a, b: F.concat(a, b))
    joined = parts.select("origin", "first.*", "total", "last", "n", block.alias("block"))
    right = (F.octet_length("block") == F.col("total")) & (F.col("n") == F.col("last")) & F.col("type").isNotNull()
    checked = F.when(F.coalesce(right, F.lit(False)), F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("segments missing for "), "origin")).cast("binary")
    )
    return whole.union(joined.select("origin", "type", "digest", "refers_to", checked.alias("block")))


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` (and ``payload``) per archived page.

    A response's payload is decoded and its digest checked against the record; a revisit
    has the length and digest that its headers state, and no payload of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for origin, kind, digest, refers, block in zip(*(c.to_pylist() for c in batch.columns)):
                head, _, body = block.partition(b"\r\n\r\n")
                fields = {k.lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
                payload = None
                if kind == "revisit":
                    size = int(fields[b"content-length"])
                else:
                    payload = dechunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
                    size = len(payload)
                    if digest != (found := base64.b32encode(hashlib.sha1(payload).digest()).decode()):
                        raise ValueError(f"{origin}: payload digest {found} instead of {digest}")
                number = lambda x: None if x is None else int(x.rpartition(":")[2])
                rows.append((number(origin), size, digest, kind, number(refers), payload if with_payload else None))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    records = reassemble(read_segments(spark, folder)).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
    return records if with_payload else records.drop("payload")
