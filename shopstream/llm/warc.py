"""Web archives in WARC format, compressed record by record with a shared dictionary.

Every archive file starts with a skippable Zstandard frame that holds a dictionary
trained on records of that archive.  Each record follows as a frame of its own, so a
reader can start at any record.  A payload that an archive set already holds is
stored as a short ``revisit`` record that refers to the full response.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.tables import read, small_side, stored
from shopstream.session import run_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 32 << 20
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload", pa.binary())])
RECORD_DDL = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")


def record_urn(page_id: int | None, url: str | None = None, digest: str | None = None) -> str:
    """A stable record id for a page; without a page id it comes from address and payload."""
    name = uuid.uuid5(uuid.NAMESPACE_OID, str(page_id)) if page_id is not None else \
        uuid.uuid5(uuid.NAMESPACE_URL, f"{digest} {url or ''}")
    return f"<urn:uuid:{name}>"


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, payload length included, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {record_urn(page_id, url, digest)}", f"WARC-Date: {DATE}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_urn(refers_to)}",
                  f"X-Refers-To-Page: {refers_to}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple:
    """The fields of :data:`RECORD` from one record; a damaged payload is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page_id, refers_to = fields.get("X-Page-ID"), fields.get("X-Refers-To-Page")
    if refers_to is None and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return (None if page_id is None else int(page_id), fields["WARC-Target-URI"], fields["WARC-Type"],
            None if refers_to is None else int(refers_to), digest, size, payload if refers_to is None else None)


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from the first records of an archive; None where they are too few to train on."""
    sample, held = [], 0
    for record in records:
        sample.append(record[:128 << 10])
        held += len(sample[-1])
        if held >= SAMPLE_BYTES:
            break
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, held // 8), sample, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(records: list[bytes]) -> bytes:
    """A whole archive file: the dictionary in a skippable frame, then one frame per record."""
    trained = train_dictionary(records)
    data = trained.as_bytes() if trained else b""
    compress = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True).compress
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(data)), data, *map(compress, records)])


def read_archive(data: bytes) -> Iterator[bytes]:
    """The records of an archive file in order."""
    frame, size = struct.unpack_from("<II", data)
    if frame != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    trained = zstandard.ZstdCompressionDict(data[8:8 + size]) if size else None
    codec, rest = zstandard.ZstdDecompressor(dict_data=trained), memoryview(data)[8 + size:]
    while rest:
        reader = codec.decompressobj()
        yield reader.decompress(rest)
        rest = rest[len(rest) - len(reader.unused_data):]


def spark_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` as a URI on the file system that Spark itself takes for it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return f"file://{found.getPath()}" if found.getScheme() == "file" else found.toString()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write every page as a WARC record into ``*.warc.zst`` files in ``folder``.

    Returns ``file`` and ``records`` of each archive: the list that :func:`read_archives`
    needs.  ``folder`` is a shared path or URI that all executors can write to.  Of pages with equal payloads of at least
    :data:`REVISIT_BYTES` bytes, the one with the largest id is stored in full and the
    others refer to it; if none of them has an id, all are stored in full.  A null page counts
    as empty; a page without an id comes back with a null id; repeated rows are written as often as they occur.  A file gets its name
    only once it is complete, and the list names the files of successful tasks alone, so
    what a lost executor left behind is never read.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"),
        F.sha1(payload).alias("digest"))
    full = rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest") \
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").select("digest", "kept")
    rows = rows.join(small_side(stored(full)), "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept")).alias("refers_to"))
    to = spark_uri(pages.sparkSession, folder)
    store, root = fs.FileSystem.from_uri(to)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(to)

        def save(records: list[bytes]) -> pa.RecordBatch:
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{path}.part") as file:
                file.write(write_archive(records))
            store.move(f"{path}.part", path)
            return pa.RecordBatch.from_pydict({"file": [path.rpartition("/")[2]], "records": [len(records)]})

        records: list[bytes] = []
        held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                for row in batch.slice(start, 200).to_pylist():
                    records.append(write_record(*row.values()))
                    held += len(records[-1])
                    if held >= ARCHIVE_BYTES:
                        yield save(records)
                        records, held = [], 0
        if records:
            yield save(records)

    return stored(rows.mapInArrow(write, "file string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives in ``folder``, with the columns of :data:`RECORD`."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows: list[tuple] = []
                for record in read_archive(data.as_buffer()):
                    rows.append(read_record(record))
                    if len(rows) == 500:
                        yield as_batch(rows)
                        rows = []
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RECORD, strict=True)], schema=RECORD)

    files = archives.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst") \
        .schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    listed = files.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(archives, "file", "left_semi")
    return listed.select("content").mapInArrow(parse, RECORD_DDL)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    folder = run_folder(spark, "warc")
    archives = write_archives(read(spark, root, "pages"), folder)
    return read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
