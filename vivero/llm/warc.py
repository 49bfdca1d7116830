"""Write pages as WARC archives and read them back.

Pages become HTTP responses in chunked transfer framing.  A payload that is
stored already becomes a ``revisit`` record without it.  Blocks over
``SEGMENT_BYTES`` are cut into a first record and ``continuation`` records,
which may end up in any file; readers bring them together again by the id of
the first one, order them by segment number and check the total length.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vivero.llm.files import read_files, write_records
from vivero.session import stored

SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 16 * 1024
#: Records in one archive file; with SEGMENT_BYTES this bounds a file's size.
FILE_RECORDS = 1024
#: Payloads found more than once are broadcast up to this count (some 60 bytes each).
BROADCAST_ROWS = 100_000

RECORD_SCHEMA = ("record_id string, record_type string, url string, page_id bigint, refers_to string, "
                 "payload_digest string, segment int, origin_id string, total_length bigint, block binary")
DECODED_SCHEMA = ("record_type string, url string, page_id bigint, refers_to string, payload_digest string, "
                  "stated_bytes bigint, payload binary, complete boolean")


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a schema that is written as ``name type, name type``."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in columns.split(", "))])


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a value in base 32, as archives write it: each 20 bits of the digest make four letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def plan_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide for each page (page_id, url, html) whether its payload is stored or refers to an equal one.

    Of equal payloads of at least ``least_bytes`` bytes the one with the
    largest page_id is stored; ``original`` names it for the others.  A null
    html is an empty payload.  Rows that repeat the largest page_id are all
    stored, as are equal payloads without any page_id.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = pages.select("page_id", base32_sha1(F.col("payload")).alias("digest"),
                           F.octet_length("payload").alias("size"))
    repeated = stored(digests.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("known"))
                      .agg(F.max("page_id").alias("last_id"), F.count(F.lit(1)).alias("times"))
                      .where("times > 1").select("known", "last_id"), "repeated-payloads")
    small = repeated.count() <= BROADCAST_ROWS
    return (pages.withColumn("digest", base32_sha1(F.col("payload")))
            .join(F.broadcast(repeated) if small else repeated, F.col("digest") == F.col("known"), "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(~F.col("page_id").eqNullSafe(F.col("last_id")), F.col("last_id")).alias("original")))


def frame_chunks(payload: bytes) -> bytes:
    """Put a payload into HTTP's chunked transfer framing."""
    parts = (payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unframe_chunks(body: bytes) -> tuple[bytes, bool]:
    """The payload of a chunked body, and whether the framing was whole."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return b"".join(parts), False
        if size == 0:
            return b"".join(parts), True
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) < size:
            break
        at = end + 4 + size
    return b"".join(parts), False


def _header(fields: dict[str, object]) -> bytes:
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n"


def _one_line(text: str | None) -> str | None:
    """A header value; line ends would close the header."""
    return None if text is None else text.replace("\r", "%0D").replace("\n", "%0A")


def records_of(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> Iterator[bytes]:
    """The records of one page: header and block, without the blank lines that end a record."""
    record_id, http = f"<urn:page:{page_id}:{digest}>", b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is None:
        block = http + b"Transfer-Encoding: chunked\r\n\r\n" + frame_chunks(payload)
    else:
        block = http + b"Content-Length: %d\r\n\r\n" % len(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    about = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": record_id,
             "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": _one_line(url), "Page-ID": page_id,
             "WARC-Payload-Digest": f"sha1:{digest}",
             "WARC-Refers-To": None if original is None else f"<urn:page:{original}:{digest}>",
             "WARC-Segment-Number": 1 if len(parts) > 1 else None,
             "Content-Type": "application/http;msgtype=response", "Content-Length": len(parts[0])}
    yield _header(about) + parts[0]
    for number, part in enumerate(parts[1:], 2):
        yield _header({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{digest}:{number}>",
                       "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Segment-Origin-ID": record_id,
                       "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
                       "Content-Length": len(part)}) + part


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each page (page_id, url, html) to gzipped archives under ``path``: see ``plan_records``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, 500).columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r for row in rows for r in records_of(*row)], pa.binary())], names=["record"])

    write_records(plan_records(pages, least_bytes).mapInArrow(build, "record binary"), path, end="\r\n\r\n",
                  per_file=FILE_RECORDS, compression="gzip")


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one uncompressed archive, each found by the length that the one before states."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        at = end + 4 + int(fields["content-length"])
        number = lambda name: int(fields[name]) if name in fields else None
        yield {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
               "url": fields.get("warc-target-uri"), "page_id": number("page-id"), "refers_to": fields.get("warc-refers-to"),
               "payload_digest": fields.get("warc-payload-digest"), "segment": number("warc-segment-number"),
               "origin_id": fields.get("warc-segment-origin-id"), "total_length": number("warc-segment-total-length"),
               "block": data[end + 4:at]}
        at += 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, continuations as they stand."""
    schema = arrow_schema(RECORD_SCHEMA)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x for batch in batches for x in batch.column("content")):
            rows = list(parse_archive(gzip.decompress(content.as_py())))
            for start in range(0, len(rows), 256):
                yield pa.RecordBatch.from_pylist(rows[start:start + 256], schema=schema)

    return read_files(spark, path).mapInArrow(parse, RECORD_SCHEMA)


def reassemble(records: DataFrame) -> DataFrame:
    """Join segmented records: one row per first record with the whole block.

    ``complete`` is false if a segment is missing or the total length differs;
    the block then holds the segments that are there.  Records without segments
    pass as they are.  Only segments are shuffled.  A record that was archived
    twice gives two rows.
    """
    kept = ["record_type", "url", "page_id", "refers_to", "payload_digest"]
    whole = records.where("segment is null").select(*kept, "block", F.lit(True).alias("complete"))
    heads = F.collect_list(F.when(F.col("segment") == 1, F.struct(*kept)))
    joined = (records.where("segment is not null")
              .groupBy(F.coalesce("origin_id", "record_id").alias("origin"))
              .agg(heads.alias("heads"), F.max("total_length").alias("total"),
                   F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"))
              .withColumn("block", F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary"))
              .withColumn("complete", F.coalesce((F.element_at("parts", -1)["segment"] == F.size("parts"))
                                                 & (F.octet_length("block") == F.col("total")), F.lit(False))))
    return whole.unionByName(joined.select(F.explode("heads").alias("head"), "block", "complete")
                             .select("head.*", "block", "complete"))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``: payloads decoded, revisits with what they refer to.

    Records of other types, such as ``warcinfo`` and ``request``, are left out.

    payload_bytes and payload_digest describe the full payload, also of a
    revisit, whose own ``payload`` is null.  ``complete`` is false where
    segments, chunks or the stated digest don't fit.
    """
    schema = arrow_schema(DECODED_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            rows = batch.to_pylist()
            for row in rows:
                head, _, payload = row.pop("block").partition(b"\r\n\r\n")
                lines = (x.lower().partition(b":") for x in head.split(b"\r\n")[1:])
                fields = {name.strip(): value.strip() for name, _, value in lines}
                if row["record_type"] == "revisit":
                    length = fields.get(b"content-length", b"")
                    row["stated_bytes"], payload = int(length) if length.isdigit() else None, None
                elif fields.get(b"transfer-encoding") == b"chunked":
                    payload, whole = unframe_chunks(payload)
                    row["complete"] &= whole
                row["payload"] = payload
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    stated = F.substring_index("payload_digest", ":", -1)
    found = F.coalesce(base32_sha1(F.col("payload")), stated)
    captures = reassemble(read_records(spark, path)).where(F.col("record_type").isin("response", "revisit"))
    return captures.mapInArrow(decode, DECODED_SCHEMA).select(
        "page_id", "url", "record_type", F.regexp_extract("refers_to", r"^<urn:page:(-?\d+):", 1).try_cast("long").alias("refers_to"),
        F.coalesce(F.octet_length("payload"), F.col("stated_bytes")).cast("long").alias("payload_bytes"),
        found.alias("payload_digest"), "payload", (F.col("complete") & F.coalesce(found == stated, F.lit(True))).alias("complete"))
