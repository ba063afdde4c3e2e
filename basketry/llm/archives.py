"""Web pages in WARC archives: writing with an index, and reading selected records back by byte range.

Every record is a gzip member of its own, so it can be read without the rest of its archive. The
index is written together with the archives and holds, per record, where it lies, its URL and the
digest of its payload. A reader picks records from the index, sorts them by place and fetches
neighbours in one request.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.common import broadcast_if_small
from basketry.llm.common import saved
from basketry.sources.store import shared_root

# Shorter payloads are always stored whole: a reference would save nothing.
LEAST_SHARED = 1000
# An archive that has grown past this many bytes is closed and another begun.
ARCHIVE_BYTES = 1 << 30
# Records of one archive are fetched together while the gap between them and their sum stay below these.
GAP_BYTES, FETCH_BYTES = 1 << 18, 1 << 23


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, with or without a scheme, and the path on it."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)


def _record(key, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record of an HTTP response; a revisit keeps the response's headers only."""
    kind = "response" if refers_to is None else "revisit"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{key}>", f"WARC-Date: {date}",
            "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    """The fields of a record that :func:`_record` wrote."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    kept = fields["WARC-Type"] == "response"
    return {"record_type": fields["WARC-Type"], "refers_to": None if kept else fields["WARC-Refers-To"][10:-1],
            "payload_bytes": int(http.rsplit(b": ", 1)[1]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if kept else None}


def find_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Pages whose payload another page with a larger key also has: rows (key, digest, refers_to).

    ``refers_to`` is the largest key with that payload. Only keys and digests are shuffled.
    """
    sized = saved(pages.filter(F.octet_length(payload) >= LEAST_SHARED)
                  .select(F.col(key).alias("key"), F.sha1(payload).alias("digest")), "digests")
    last = sized.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return sized.join(last, "digest").filter("key < refers_to").distinct()


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one WARC record per row into archives in the shared folder; returns their index.

    Of the pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the largest key
    is stored whole; the others refer to it. NULL payloads are empty, NULL URLs too. Rows that share
    the largest key are all stored whole, and so are rows with a NULL key. Index columns: key, url,
    digest, path, offset, length. Every task writes archives of its own; what a lost task wrote is
    in no index.
    """
    folder = f"{shared_root(pages.sparkSession)}/basketry/llm/archives-{uuid.uuid4().hex}"
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    copies = broadcast_if_small(saved(find_revisits(rows, "key", "payload"), "revisits"))
    rows = rows.withColumn("digest", F.sha1("payload")).join(copies, ["key", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        system, at = _open(folder)
        system.create_dir(at)
        out, path, offset = None, None, archive_bytes
        for batch in batches:
            paths, offsets, lengths = [], [], []
            for row in zip(*(batch[c] for c in ("key", "url", "payload", "digest", "refers_to"))):
                packer = zlib.compressobj(wbits=31)
                record = packer.compress(_record(*(v.as_py() for v in row), date)) + packer.flush()
                if offset >= archive_bytes:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, path, offset = system.open_output_stream(f"{at}/{name}", compression=None), f"{folder}/{name}", 0
                out.write(record)
                paths.append(path), offsets.append(offset), lengths.append(len(record))
                offset += len(record)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["url"], batch["digest"], pa.array(paths, pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], names=["key", "url", "digest", "path", "offset", "length"])
        if out:
            out.close()

    schema = T.StructType([rows.schema["key"], *T._parse_datatype_string("url string, digest string, path string, offset long, length long")])
    return saved(rows.mapInArrow(write, schema), "index").withColumnRenamed("key", key)


def read_records(index: DataFrame, key: str = "page_id") -> DataFrame:
    """The records that ``index`` rows point to: the whole index, or any choice of its rows.

    Adds to key and url: record_type, refers_to, payload_bytes, payload_digest and payload. A revisit
    has no payload of its own; its size and digest are those of the full payload.
    """
    fields = T._parse_datatype_string("record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size >> 26)
    rows = (index.select(F.col(key).alias("key"), "url", "path", "offset", "length")
            .repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, offset, length = (batch[c].to_pylist() for c in ("path", "offset", "length"))
            first = 0
            for i in range(1, len(path) + 1):
                end = offset[i - 1] + length[i - 1]
                if i < len(path) and path[i] == path[first] and offset[i] - end < GAP_BYTES and offset[i] + length[i] - offset[first] < FETCH_BYTES:
                    continue
                system, at = _open(path[first])
                with system.open_input_file(at) as file:
                    data = file.read_at(end - offset[first], offset[first])
                found = [_parse(zlib.decompress(data[offset[k] - offset[first]:][:length[k]], wbits=31)) for k in range(first, i)]
                part = batch.slice(first, i - first)
                yield pa.RecordBatch.from_arrays(
                    [part["key"], part["url"], *(pa.array([r[f.name] for r in found], t) for f, t in zip(fields, types))],
                    names=["key", "url", *fields.names])
                first = i

    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    kind = rows.schema["key"].dataType
    return (rows.mapInArrow(read, T.StructType([rows.schema["key"], rows.schema["url"], *fields]))
            .withColumn("refers_to", F.col("refers_to").cast(kind)).withColumnRenamed("key", key))
