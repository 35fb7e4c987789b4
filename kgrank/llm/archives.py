"""Legacy ARC archives converted to WARC, written and read back record by record.

An ARC file begins with a version block that names the fields of its header lines:
five in version 1, ten in version 2.  Every record is read by its declared length.
The converter synthesises what WARC asks for and ARC lacks: a record id that is the
same on every run, an ISO timestamp, the record type and a SHA-256 payload digest.
Equal payloads are stored once; later records revisit the first.

WARC files are written one a task, each record compressed on its own as the format
recommends, under a temporary name until complete, so a repeated task leaves one
whole file.  Reading streams one record at a time.

Records that are no HTTP responses, such as ``dns:`` lookups, become resources of their own
content type.  A record's key is the value of its HTTP header ``X-Record-Key``, or follows from
its file's content and its place there; WARC records carry it, and the payload's length, along.

Defined results: a header line that is cut or malformed is passed over with whatever follows it,
up to the next well-formed one.  A file without a version block is read by the number of fields
in its header lines.  A null file has no records.  A null payload is empty.  Small payloads are always stored.  Among
equal payloads of HTTP responses the smallest key is stored.
Records that repeat a key are written each.  No records give no files and no rows.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.session import scratch_path, shuffle_partitions

#: Fields of an ARC header line by version.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
          "Filename", "Archive-length"],
}
KEY_HEADER = "X-Record-Key"
LENGTH_HEADER = "X-Payload-Length"
RECORDS = "key long, url string, ip string, date string, type string, head binary, payload binary, " \
    "payload_bytes long, digest string"
#: A header line of either version: a URL, an address, a time, further fields and the length.
_HEADER = re.compile(rb"^(\S+ \S+ \d{14} \S+ (?:(?:\S+ ){5})?\d+)\r?\n", re.M)


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file: its header fields by name, ``at``, where it begins, and ``block``."""
    at = 0
    while header := _HEADER.search(content, at):
        values = header[1].decode("utf-8", "replace").split(" ")
        fields = next(names for names in ARC_FIELDS.values() if len(names) == len(values))
        record = dict(zip(fields, values, strict=True)) | {"at": header.start()}
        at = header.end() + int(record["Archive-length"])
        if not record["URL"].startswith("filedesc:"):
            yield record | {"block": content[header.end():at]}


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head with its blank line, and body; a block without a head is all body."""
    cut = block.find(b"\r\n\r\n") + 4
    return (block[:cut], block[cut:]) if block.startswith(b"HTTP/") and cut > 3 else (b"", block)


def http_field(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        field, _, value = line.partition(b":")
        if field.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _arc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "url", "ip", "date", "type", "head", "payload", "payload_bytes", "digest"]
    kinds = [pa.int64(), *[pa.string()] * 4, pa.binary(), pa.binary(), pa.int64(), pa.string()]
    for batch in batches:
        for content in batch.column(0):
            rows, file, content = [], None, content.as_py() or b""
            for record in arc_records(content):
                head, body = _split_http(record["block"])
                key = http_field(head, KEY_HEADER)
                if key is None:
                    file = file or hashlib.sha256(content).digest()
                    place = hashlib.sha256(file + record["at"].to_bytes(8, "big")).digest()
                    key = -1 - (int.from_bytes(place[:8], "big") >> 1)  # below all keys that a header gives
                t = record["Archive-date"]
                taken = f"{t[:4]}-{t[4:6]}-{t[6:8]}T{t[8:10]}:{t[10:12]}:{t[12:]}Z"
                rows.append((int(key), record["URL"], record["IP-address"], taken, record["Content-type"], head, body,
                             len(body), hashlib.sha256(body).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def record_id(key: int, url: str, date: str, digest: str) -> str:
    """The same identifier for the same record on every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {url} {date} {digest}')}>"


def warc_record(row: dict) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP head and leaves out the payload."""
    first = row["first"]
    block = row["head"] + (b"" if first else row["payload"])
    kind, content = ("response", "application/http; msgtype=response") if row["head"] else ("resource", row["type"])
    fields = [("WARC-Type", "revisit" if first else kind),
              ("WARC-Record-ID", record_id(row["key"], row["url"], row["date"], row["digest"])),
              ("WARC-Date", row["date"]), ("WARC-Target-URI", row["url"]), ("WARC-IP-Address", row["ip"]),
              ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
              (KEY_HEADER, str(row["key"])), (LENGTH_HEADER, str(row["payload_bytes"])),
              ("Content-Type", content), ("Content-Length", str(len(block)))]
    if first:
        fields += [("WARC-Refers-To", record_id(first["key"], first["url"], first["date"], row["digest"])),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _write_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        name = posixpath.join(root, f"part-{task.partitionId():05d}.warc.gz")
        draft, count = f"{name}.{task.taskAttemptId()}", 0
        out = None
        for batch in batches:
            for k in range(batch.num_rows):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(draft, compression=None)
                out.write(gzip.compress(warc_record(batch.slice(k, 1).to_pylist()[0]), 6, mtime=0))
                count += 1
        if out is not None:
            out.close()
            store.move(draft, name)
            yield pa.RecordBatch.from_pydict({"file": [posixpath.basename(name)], "records": [count]})
    return run


def read_warc(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a compressed WARC stream."""
    unzip, held = zlib.decompressobj(31), bytearray()

    def more() -> bool:
        nonlocal unzip
        data = unzip.unused_data if unzip.eof else b""
        if unzip.eof:
            unzip = zlib.decompressobj(31)
        data = data or stream.read(1 << 18)
        held.extend(unzip.decompress(data))
        return bool(data)

    while True:
        while (cut := held.find(b"\r\n\r\n")) < 0:
            if not more():
                return
        lines = bytes(held[:cut]).decode("utf-8", "replace").split("\r\n")
        fields = {name.strip(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
        end = cut + 4 + int(fields["Content-Length"])
        while len(held) < end + 4:
            if not more():
                raise ValueError("the archive ends within a record")
        yield fields, bytes(held[cut + 4:end])
        del held[:end + 4]


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = ["key", "record_id", "record_type", "url", "date", "payload_bytes", "payload_digest", "refers_to_id"]
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(posixpath.join(root, file), compression=None) as stream:
                    for fields, block in read_warc(stream):
                        kind = fields["WARC-Type"]
                        body = block if kind == "resource" else _split_http(block)[1]
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        if kind != "revisit" and hashlib.sha256(body).hexdigest() != digest:
                            raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
                        rows.append((int(fields[KEY_HEADER]), fields["WARC-Record-ID"], kind, fields["WARC-Target-URI"],
                                     fields["WARC-Date"], int(fields[LENGTH_HEADER]), digest,
                                     fields.get("WARC-Refers-To")))
                columns = zip(*rows, strict=True)
                kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
    return run


def convert(arc_files: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write ``arc_files (content)`` as WARC files into ``folder``: ``(file, records)``.

    Payloads of ``least_bytes`` or more that occur again become revisits.
    """
    spark = arc_files.sparkSession
    path = scratch_path(spark, "arc-index")
    # Only the index is stored; the payloads are parsed again when they are written.
    records = arc_files.select("content").mapInArrow(_arc_rows, RECORDS)
    records.select("key", "url", "date", "payload_bytes", "digest", (F.length("head") > 0).alias("is_http")).write.parquet(path)
    index = spark.read.parquet(path)
    large = index.filter((F.col("payload_bytes") >= least_bytes) & F.col("is_http"))
    firsts = large.groupBy("digest").agg(F.min(F.struct("key", "url", "date")).alias("first"),
                                         F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "first")
    again = large.select("key", "digest").join(firsts, "digest").filter("key > first.key") \
        .dropDuplicates(["key", "digest"])
    marked = records.join(again, ["key", "digest"], "left")
    written = f"{path}-files"
    marked.mapInArrow(_write_files(folder), "file string, records long").write.parquet(written)
    return spark.read.parquet(written)


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The records of the WARC ``files (file)`` in ``folder``, payloads checked against their digests."""
    width = shuffle_partitions(files.sparkSession)
    return files.select("file").repartition(width).mapInArrow(
        _read_files(folder), "key long, record_id string, record_type string, url string, date string, "
        "payload_bytes long, payload_digest string, refers_to_id string")


def archive(arc_files: DataFrame, folder: str | None = None) -> DataFrame:
    """Convert, read back, and name the record that each revisit refers to.

    ``(key, payload_bytes, payload_digest, record_type, refers_to, url, date, record_id)``
    """
    folder = folder or scratch_path(arc_files.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    path = scratch_path(arc_files.sparkSession, "warc-index")
    read_archives(convert(arc_files, folder), folder).write.parquet(path)
    found = arc_files.sparkSession.read.parquet(path)
    stored = found.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("key").alias("refers_to")).dropDuplicates(["refers_to_id"])
    return found.join(stored, "refers_to_id", "left").select(
        "key", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "date", "record_id")
