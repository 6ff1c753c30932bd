"""Web pages to WARC archives, and archives to one gzip member per record with an offset index.

``write_archives`` writes pages as a crawler's plain dump does: each file is one
gzip stream. Such a file can only be read from its start. ``normalise`` inflates
each file once, as a stream, and writes every record as a gzip member of its
own, with an index of where each begins. ``read_records`` then reads any
records by their offsets.

Payloads that several pages share are stored once: the page with the smallest
id is the response, and the others are revisits that refer to it.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import work_dir

#: Shorter payloads are always written out.
MIN_REVISIT_BYTES = 100
#: WARC needs a date for each record; pages carry none.
DATE = "1970-01-01T00:00:00Z"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("archive string, offset bigint, length bigint, record_id string, record_type string, target_uri string, "
         "refers_to string, payload_digest string")
_INDEXED = ("WARC-Record-ID", "WARC-Type", "WARC-Target-URI", "WARC-Refers-To", "WARC-Payload-Digest")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a null value leaves its line out."""
    parts = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")) for name, value in fields]
    return F.concat(*[F.coalesce(part, F.lit("")) for part in parts], F.lit("\r\n"))


def _page_uri(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html), one gzip stream per file.

    A null html is an empty payload. White space and control characters in an
    address become %20; a page without one is addressed by its id. Rows that
    repeat a page id are records of their own, all responses if the id is the
    payload's smallest. Null ids are allowed and refer to others' payloads;
    payloads of null ids alone are all written out.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html, 256).alias("digest"))
    shared = rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest") \
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null").drop("n")
    # As a stored table its size is known, so a small one is broadcast and the pages stay where they are.
    place = work_dir(spark, "shared-payloads")
    shared.write.parquet(place)
    rows = rows.join(spark.read.schema(shared.schema).parquet(place), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", "text/html; charset=utf-8"),
                                                         ("Content-Length", F.col("size").cast("string"))))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    address = F.when(F.length("url") > 0, F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"))
    header = _lines(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _page_uri("page_id")),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", F.coalesce(address, F.regexp_replace(_page_uri("page_id"), "[<>]", ""))),
        ("WARC-Refers-To", F.when(revisit, _page_uri("first_id"))),
        ("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", F.octet_length(block).cast("string")))
    # The writer ends each row with the last line feed of the record.
    rows.select(F.concat(F.lit("WARC/1.1\r\n"), header, block, F.lit("\r\n\r")).alias("value")) \
        .write.option("compression", "gzip").option("lineSep", "\n").text(folder)


def _store(path: str):
    """The file system that a path names, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and whole bytes of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        fields = dict(field.decode("utf-8", "replace").strip().split(": ", 1) for field in lines[1:-1] if b": " in field)
        size = int(fields["Content-Length"])
        if len(block := stream.read(size)) < size:
            raise ValueError(f"{fields.get('WARC-Record-ID')} is cut off")
        yield fields, b"".join([*lines, block, b"\r\n\r\n"])


def normalise(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Rewrite every archive in a folder with a gzip member per record; return the stored index of the new files.

    A file is inflated once and held one record at a time. Every attempt at a
    file writes to a name of its own, and the index lists those of finished
    tasks only, so a lost executor leaves at most files that nothing refers to.
    An empty folder gives an empty index; a broken archive is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives).select("path")
    target = f"{folder.rstrip('/')}/archives"

    def rewrite(batches):
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            source, place = _store(path)
            name = f"{target}/{uuid.uuid4().hex}.warc.gz"
            store, new_place = _store(name)
            store.create_dir(new_place.rpartition("/")[0], recursive=True)
            found, offset = [], 0
            with source.open_input_stream(place, compression=None) as raw, store.open_output_stream(new_place, compression=None) as out:
                for fields, record in _records(gzip.GzipFile(fileobj=raw)):
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    found.append((name, offset, len(member), *(fields.get(field) for field in _INDEXED)))
                    offset += len(member)
            if found:
                types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * len(_INDEXED)]
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), types, strict=True)],
                                                 names=[field.split()[0] for field in INDEX.split(", ")])

    files.repartition(max(1, files.count())).mapInArrow(rewrite, INDEX).write.parquet(f"{folder.rstrip('/')}/index")
    return spark.read.schema(INDEX).parquet(f"{folder.rstrip('/')}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The index's rows with ``payload_length`` as the page's server gave it and ``payload``, null for a revisit."""
    names = index.columns

    def read(batches):
        name, file = None, None
        for batch in batches:
            lengths, payloads = [], []
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if archive != name:
                    store, place = _store(archive)
                    name, file = archive, store.open_input_file(place)
                file.seek(offset)
                _, _, block = gzip.decompress(file.read(length)).partition(b"\r\n\r\n")
                http, _, payload = block.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
                lengths.append(int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1]))
                payloads.append(payload)
            revisits = [kind == "revisit" for kind in batch.column(4).to_pylist()]
            payload = pa.array([None if again else value for again, value in zip(revisits, payloads, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths, pa.int64()), payload],
                                             names=[*names, "payload_length", "payload"])

    return index.mapInArrow(read, f"{INDEX}, payload_length bigint, payload binary")
