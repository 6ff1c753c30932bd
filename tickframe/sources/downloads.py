"""Downloading index histories on the executors.

The manifest (one row per index with its URL) is spread over tasks and each
task fetches its URLs with ``mapInPandas``. Every attempt becomes a row of the
download log (status 200, an HTTP error status, or null on a time-out, a
network failure or a malformed URL) and every line of a successful body a row of the line
table, the inputs of the ingest job. Because a download can change between
attempts, both tables are written once and read back, so later steps never
fetch again when tasks are recomputed.

``download_bodies`` keeps whole bodies, byte for byte, instead of lines.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_SCHEMA = ("index_sym STRING, url STRING, requested_at TIMESTAMP, status INT, content_length BIGINT, "
                "line_no INT, line STRING")
LOG_SCHEMA = ("fetch_id BIGINT, index_sym STRING, url STRING, requested_at TIMESTAMP, status INT, "
              "content_length BIGINT")
LINES_SCHEMA = "fetch_id BIGINT, line_no INT, line STRING"
BODIES_SCHEMA = ("fetch_id BIGINT, index_sym STRING, requested_at TIMESTAMP, url STRING, body BINARY, "
                 "error STRING")


def _fetch_one(url: str, timeout: float) -> tuple[int | None, bytes | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            body = response.read()
            status = getattr(response, "status", None)
            return (200 if status is None else int(status)), body
    except urllib.error.HTTPError as error:
        return int(error.code), error.read() or b""
    except (OSError, http.client.HTTPException, ValueError):
        return None, None


def _fetcher(timeout: float):
    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for index_sym, url in zip(frame["index_sym"], frame["url"]):
                requested = pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_localize(None)
                status, body = _fetch_one(url, timeout)
                if body is None:
                    yield pd.DataFrame({"index_sym": [index_sym], "url": [url], "requested_at": [requested],
                                        "status": [status], "content_length": [None],
                                        "line_no": [None], "line": [None]})
                    continue
                text = body.decode("utf-8", errors="replace")
                lines = text.split("\n")
                if lines and lines[-1] == "":
                    lines = lines[:-1]
                lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
                n = max(1, len(lines))
                yield pd.DataFrame({
                    "index_sym": [index_sym] * n, "url": [url] * n, "requested_at": [requested] * n,
                    "status": [status] * n, "content_length": [len(body)] * n,
                    "line_no": list(range(1, len(lines) + 1)) or [None],
                    "line": lines or [None]})
    return fetch


def download(manifest: DataFrame, root: str, timeout: float = 30.0,
             tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fetch every manifest URL once and store the download log and lines under ``root``.

    ``manifest`` needs ``index_sym`` and ``url`` (rows with a null URL are
    skipped). Returns (log, lines) read back from ``root/fetches`` and
    ``root/lines``; ``fetch_id`` is a hash of index, URL and request time.
    """
    spark = manifest.sparkSession
    urls = manifest.where(F.col("url").isNotNull()).select("index_sym", "url")
    n = tasks or spark.sparkContext.defaultParallelism
    fetched = urls.repartition(n, "url").mapInPandas(_fetcher(timeout), FETCH_SCHEMA)
    fetch_id = F.xxhash64("index_sym", "url", "requested_at")
    staged = fetched.withColumn("fetch_id", fetch_id)
    staged.write.mode("overwrite").parquet(f"{root}/attempts")
    attempts = spark.read.parquet(f"{root}/attempts")
    log = attempts.select("fetch_id", "index_sym", "url", "requested_at", "status", "content_length").distinct()
    log.write.mode("overwrite").parquet(f"{root}/fetches")
    attempts.where(F.col("line_no").isNotNull()).select("fetch_id", "line_no", "line") \
        .write.mode("overwrite").parquet(f"{root}/lines")
    return (spark.read.schema(LOG_SCHEMA).parquet(f"{root}/fetches"),
            spark.read.schema(LINES_SCHEMA).parquet(f"{root}/lines"))


def read_download(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The download log and lines stored by ``download``."""
    return (spark.read.schema(LOG_SCHEMA).parquet(f"{root}/fetches"),
            spark.read.schema(LINES_SCHEMA).parquet(f"{root}/lines"))


def _body_of(url: str | None, timeout: float) -> tuple[bytes | None, str | None]:
    """The body at an address, or why there is none."""
    if url is None:
        return None, "no address"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.read(), None
    except (OSError, http.client.HTTPException, ValueError) as error:
        return None, f"{type(error).__name__}: {error}"


def download_bodies(attempts: DataFrame, root: str, timeout: float = 30.0) -> DataFrame:
    """Fetch the address of every attempt, add the outcomes to those under ``root`` and report this run's.

    ``attempts`` needs ``fetch_id``, ``index_sym``, ``requested_at`` and
    ``url``. The report has a row per attempt: ``ok``, the body's ``n_bytes``
    and ``md5``, or the ``error``. No failure stops the job.
    """
    spark = attempts.sparkSession

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, url in enumerate(batch["url"].to_pylist()):
                body, error = _body_of(url, timeout)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(row, 1).columns, pa.array([body], pa.binary()), pa.array([error], pa.string())],
                    names=[*batch.schema.names, "body", "error"])

    run = f"{root.rstrip('/')}/run={uuid.uuid4().hex}"
    (attempts.select("fetch_id", "index_sym", "requested_at", "url")
     .repartition(spark.sparkContext.defaultParallelism, "fetch_id", "url")
     .mapInArrow(fetch, BODIES_SCHEMA).write.parquet(run))
    return spark.read.schema(BODIES_SCHEMA).parquet(run).select(
        "fetch_id", "index_sym", F.col("error").isNull().alias("ok"),
        F.octet_length("body").cast("bigint").alias("n_bytes"), F.md5("body").alias("md5"), "error")


def current_bodies(spark: SparkSession, root: str) -> DataFrame:
    """The body of each index's newest successful download; failed ones leave it in place."""
    fetched = spark.read.schema(BODIES_SCHEMA).parquet(root).where("error is null")
    newest = fetched.groupBy("index_sym").agg(F.max(F.struct("requested_at", "fetch_id")).alias("newest"))
    return (fetched.join(newest, "index_sym")
            .where(F.struct("requested_at", "fetch_id").eqNullSafe(F.col("newest")))
            .select("index_sym", "fetch_id", "requested_at", "body").dropDuplicates(["index_sym"]))
