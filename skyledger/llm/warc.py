"""Write web pages as WARC archives with Spark, and read archives as a Spark data source.

Pages with equal payloads are stored once: the one with the largest id as a
``response``, the others as ``revisit`` records that refer to it.

The reader plans one partition for each file. It parses a record's headers
first, tests record type and header values that a query asks for, and passes
over the payloads of records or queries that don't need them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from skyledger.llm.workspace import Workspace

END = "\r\n\r\n"
SCHEMA = """record_id string, record_type string, target_uri string, date string, payload_digest string,
    refers_to string, payload_bytes long, payload binary"""
#: The header that holds each column a query may filter on.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [(x.as_py() or "").encode() for x in batch["html"]]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(map(len, payloads), pa.int64()), pa.array(map(payload_digest, payloads), pa.string())],
            ["id", "bytes", "digest"],
        )


def write_warc(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    compression: str = "none",
    records_per_file: int = 1_000_000,
) -> None:
    """Write one record for each page below ``path``, a new folder in any store that Spark writes to.

    Payloads of fewer than ``least_bytes`` bytes are always stored in full. A
    null page counts as empty and a null address is left out. Ids must be unique
    and not null; a page's record is ``<urn:page:ID>``. Other columns are
    ignored. An empty table gives archives without records.
    """
    space = Workspace(pages.sparkSession)
    page = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    )
    digests = space.save(page.mapInArrow(_digests, "id long, bytes long, digest string"), "digests")
    stored = (
        digests.where(F.col("bytes") >= least_bytes)
        .groupBy("digest", "bytes")
        .agg(F.max("id").alias("response"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    # Only repeated pages are listed here, so the join mostly has a small side.
    repeats = space.save(
        digests.join(stored, ["digest", "bytes"]).where("id != response").select("id", "response"), "repeats"
    )
    kept = page.join(repeats, "id", "left")
    digest = F.udf(lambda html: payload_digest(html.encode()), "string", useArrow=True)
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(END),
    )
    first = F.col("response").isNull()
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(first, F.lit("response")).otherwise(F.lit("revisit"))),
        line("WARC-Record-ID", urn("id")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest("html"))),
        F.when(first, F.lit("")).otherwise(
            F.concat(
                line("WARC-Refers-To", urn("response")),
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            )
        ),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
    )
    body = F.when(first, F.concat("http", "html")).otherwise(F.col("http"))
    records = kept.withColumn("http", http).select(
        F.concat(head, F.octet_length(body).cast("string"), F.lit(END), body).alias("value")
    )
    # Spark's text writer ends each value with the two line breaks that end a record.
    records.write.option("lineSep", END).option("compression", compression).option(
        "maxRecordsPerFile", records_per_file
    ).text(path)


def _headers(stream: io.BufferedIOBase) -> tuple[str, dict[str, str]]:
    """The first line of a block of headers, and the headers by lower-case name."""
    # Any bytes may stand in a header; those that are no UTF-8 are replaced.
    first, found = stream.readline().decode(errors="replace").strip(), {}
    while line := stream.readline().decode(errors="replace").strip():
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip()
    return first, found


def records(stream: io.BufferedIOBase, wanted: dict[str, set], payloads: bool, verify: bool) -> Iterator[tuple]:
    """Records of an archive whose headers have the ``wanted`` values, as rows of ``SCHEMA``.

    Without ``payloads`` and ``verify``, payloads are passed over unread.
    """
    while True:
        version, head = _headers(stream)
        if not version and not head:
            if not stream.read(1):
                return
            raise ValueError("an archive's record does not start where the one before ends")
        size = int(head["content-length"])
        row = {column: head.get(name) for column, name in HEADERS.items()}
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        if any(row[column] not in values for column, values in wanted.items()):
            stream.seek(size + len(END), io.SEEK_CUR)
            continue
        start, length, payload = stream.tell(), size, None
        if head.get("content-type", "").startswith("application/http"):
            _, http = _headers(stream)
            length = int(http.get("content-length", size - (stream.tell() - start)))
        left = size - (stream.tell() - start)
        if row["record_type"] != "revisit" and (payloads or verify):
            payload = stream.read(left)
            if len(payload) != left or verify and row["payload_digest"] not in (None, payload_digest(payload)):
                raise ValueError(f"damaged record {row['record_id']}")
            left = 0
        stream.seek(left + len(END), io.SEEK_CUR)
        yield (*row.values(), length, payload if payloads else None)


class ArchiveFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.verify = options.get("verify", "false").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                column = f.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(folder)
        files = [info] if info.type == fs.FileType.File else store.get_file_info(fs.FileSelector(folder, recursive=True))
        return [ArchiveFile(f.path) for f in files if f.type == fs.FileType.File and f.size and f.base_name[0] not in "._"]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.value) as file:
            packed = file.read(2) == b"\x1f\x8b"
            file.seek(0)
            stream = gzip.GzipFile(fileobj=file) if packed else file
            yield from records(io.BufferedReader(stream, 1 << 20), self.wanted, self.payloads, self.verify)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``: a file or folder of archives, plain or gzip.

    Options: ``payloads`` (true), ``verify`` payload digests (false).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def read_warc(spark: SparkSession, path: str, payloads: bool = True, verify: bool = False) -> DataFrame:
    """Records of the archives at ``path``, a URI with its scheme or a local path.

    Switches on the session's filter pushdown for Python data sources, so
    filters on header columns are tested before payloads are read.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    options = {"payloads": str(payloads).lower(), "verify": str(verify).lower()}
    return spark.read.format("warc").options(**options).load(path)
