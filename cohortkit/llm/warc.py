"""Web archives (WARC 1.1): a sharded writer with the same files in every run, and a reader.

Pages are dealt in order to shards of about as many rows each, whose borders come from exact
row numbers, so neither the number of tasks nor a lost one changes a file. The records of a
shard are written in order into files that roll over at a compressed size. A file gets a
temporary name until it is complete. The manifest, written last, lists the files of the
archive; whatever it doesn't list, such as the rest of a lost task, isn't part of it.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.frames import keep, numbered

ROLL_BYTES = 64 << 20
REVISIT_FROM = 100
#: An archive of n times this size has about sqrt(n) shards: many tasks write a small one, and a large one has few borders.
SHARD_UNIT = 256 << 10
#: Compressed bytes that one task reads, at least where there are more of them than the cluster has cores.
READ_BYTES = 256 << 20
DATE = "2000-01-01T00:00:00Z"
MANIFEST = "file string, n_records long, n_bytes long, sha256 string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
NAME = "<urn:page:{}>"


def _member(page: int | None, nth: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record as a gzip member, the `nth` of its page. `first`: the page whose response this record revisits."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (b"" if first is not None else payload)
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", NAME.format(f"{page}:{nth}" if nth else page)),
              ("WARC-Date", date), ("Content-Type", "application/http;msgtype=response"),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
              ("Content-Length", len(block))]
    if url is not None:  # a line break would end the field
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x1f%]", lambda m: f"%{ord(m[0]):02X}", url)))
    if first is not None:
        fields += [("WARC-Refers-To", NAME.format(first)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _shard_of(page: str, starts: list[int]) -> Column:
    """How many of the sorted `starts` the page has reached, by binary search; 0 for null."""
    if not starts:
        return F.lit(0)
    borders = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<long>")  # one constant, however many there are
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(borders, at + step - 1) <= F.col(page), at + step).otherwise(at))


def _shard_starts(known: DataFrame) -> list[int]:
    """First page of every shard but the first, for rows of page_id and size."""
    rows, size = known.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    per_shard = math.ceil(rows / max(1, math.ceil(math.sqrt(size / SHARD_UNIT))))
    if per_shard >= rows:
        return []
    starts = numbered(known.select("page_id"), "n", "page_id").where((F.col("n") > 0) & (F.col("n") % per_shard == 0))
    return sorted(r[0] for r in starts.where("page_id is not null").distinct().collect())


def write_archive(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES,
                  revisit_from: int = REVISIT_FROM, date: str = DATE) -> DataFrame:
    """Archive `pages` (page_id, url, html) in the new `folder`, which all executors reach.

    Returns the manifest: file, n_records, n_bytes, sha256. A null html is an empty
    payload. Of payloads of at least `revisit_from` bytes that are equal, the smallest
    page_id is stored and the others refer to it. Each row gives a record of its own: rows
    that repeat an id, or have none, are numbered within it, lie in one shard, and are stored
    whole if their payload is. Other columns are ignored, whatever their names. An empty table
    gives an archive without records.
    """
    from pyarrow import fs

    records = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    known = keep(records.select("page_id", "digest", F.length("payload").cast("long").alias("size")))
    large = known.where(F.col("size") >= revisit_from)
    first = keep(large.groupBy("digest").agg(F.min("page_id").alias("first")))
    revisits = large.join(first, "digest").where("page_id <> first").select("page_id", "digest", "first").distinct()
    # a revisit is announced by a row without payload that sorts before the page, so payloads are shuffled once
    records = (records.withColumn("first", F.lit(None).cast("long"))
               .unionByName(revisits.withColumn("url", F.lit(None).cast("string")).withColumn("payload", F.lit(None).cast("binary")))
               .select(_shard_of("page_id", _shard_starts(known)).alias("shard"), "page_id", "url", "payload", "digest", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        files, out, announced, last, nth, roll = [], None, {}, None, 0, 0

        def close():
            out.close()
            name = f"{last[0]:06d}-{roll:04d}.warc.gz"
            store.move(f"{root}/{temporary}", f"{root}/{name}")
            files.append((name, count, size, total.hexdigest()))

        for batch in batches:
            for shard, page, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if payload is None:
                    announced = {(page, digest): first} | {k: v for k, v in announced.items() if k[0] == page}
                    continue
                if last is None or shard != last[0]:
                    out, roll = out and close(), 0
                nth = nth + 1 if last == (shard, page) else 0
                last = shard, page
                if out is None:
                    temporary, count, size, total = f"_{uuid.uuid4().hex}", 0, 0, hashlib.sha256()
                    out = store.open_output_stream(f"{root}/{temporary}", compression=None)
                out.write(member := _member(page, nth, url, payload, digest, announced.get((page, digest)), date))
                total.update(member)
                count, size = count + 1, size + len(member)
                if size >= roll_bytes:
                    out, roll = close(), roll + 1
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*files, strict=True) if files else [[]] * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
            names=["file", "n_records", "n_bytes", "sha256"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    order = ("shard", "page_id", F.col("payload").isNotNull(), "digest", "url")  # total but for rows that are equal
    records.repartition("shard").sortWithinPartitions(*order).mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Header fields, length of the page and stored payload of each record of an uncompressed stream."""
    while stream.readline().strip():
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        yield fields, int(http.rpartition(b"Content-Length: ")[2]), payload


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Revisits have an empty payload; `refers_to` names the page that has it, and size and
    digest are those of the full one. Files are read in parallel, each record by record,
    however long they are. A payload that doesn't match its size or digest fails.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip
        from urllib.parse import unquote

        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

        def page(name: str | None) -> int | None:
            number = name[10:-1].partition(":")[0] if name else "None"
            return None if number == "None" else int(number)

        rows, size = [], 0
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{root}/{name}", compression=None, buffer_size=1 << 20) as raw, gzip.open(raw) as stream:
                for fields, length, payload in _records(stream):
                    kind, url, digest = fields["WARC-Type"], fields.get("WARC-Target-URI"), fields["WARC-Payload-Digest"][7:]
                    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
                        raise ValueError(f"{name}: payload of {fields['WARC-Record-ID']} is damaged")
                    rows.append((page(fields["WARC-Record-ID"]), url and unquote(url), kind,
                                 page(fields.get("WARC-Refers-To")), length, digest, payload))
                    size += len(payload)
                    if size > 8 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    files = spark.read.parquet(f"{folder}/manifest")
    n, size = files.agg(F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    tasks = max(1, min(n, max(spark.sparkContext.defaultParallelism, size // READ_BYTES)))
    return files.select("file").repartition(tasks).mapInArrow(read, RECORDS)  # a stated number is never coalesced
