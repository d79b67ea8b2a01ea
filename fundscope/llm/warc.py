"""Write web archives (WARC), make each record a gzip member of its own, and read them back.

Crawlers often leave an archive as one gzip stream, which can only be read from its start.
The normaliser inflates such a stream once, writes every record as a separate member and
lists where each begins, so that any record can be read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.session import checkpoint_dir, read_table

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("archive string, offset long, length long, record_id string, record_type string, "
         "target_uri string")
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_bytes long, payload_digest string")
_END = "\r\n\r\n"


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``digest`` (SHA-256) and ``refers_to`` to a (page_id, url, html) table.

    Of pages with the same payload of at least ``min_bytes`` bytes, all but the one of the
    lowest id refer to that one. Only digests and ids are grouped, never the payloads.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    repeated = pages.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))
    return pages.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``mark_revisits``, each file as a single gzip stream.

    A response holds its payload. A revisit holds none, but the digest and size of the full
    payload and the record it refers to.
    """

    def field(name: str, value) -> Column:
        # A line break in a value would end the header line.
        return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F]+", " "))

    revisit = F.col("refers_to").isNotNull()
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, field("WARC-Refers-To", F.format_string("<urn:page:%d>", "refers_to"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        field("X-Payload-Length", F.octet_length("html")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        field("Content-Length", F.when(revisit, 0).otherwise(F.octet_length("html"))))
    record = F.concat(header, F.lit(_END), F.when(revisit, "").otherwise(F.col("html")))
    pages.select(record).write.option("lineSep", _END).option("compression", "gzip").text(path)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a local path or a URI."""
    if re.match(r"[a-z0-9]+:/", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Yield (header fields in lower case, payload, whole record) from inflated WARC bytes."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = dict(part.decode().rstrip("\r\n").split(": ", 1) for part in head[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        payload = stream.read(int(fields["content-length"]))
        yield fields, payload, b"".join([*head, line, payload, _END.encode()])


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives of a folder with one gzip member per record; return their index.

    Each archive is inflated once, as a stream, by one task, which holds one record at a
    time. It is written under a temporary name and then renamed, so a repeated task does no
    harm. The index (archive, offset and length of each member, record id, type and URI)
    is written as Parquet to the folder ``index`` beside the archives.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    archives = listed.select("path", "length").orderBy(F.desc("length")).select("path")
    n = max(1, archives.count())

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            name = posixpath.basename(path).split(".")[0] + ".warc.gz"
            store, folder = open_folder(target)
            store.create_dir(folder, recursive=True)
            part = f"{folder}/.{name}.{TaskContext.get().taskAttemptId()}"
            rows, offset = [], 0
            input_store, input_path = open_folder(path)
            with (input_store.open_input_stream(input_path, compression=None) as packed,
                  gzip.GzipFile(fileobj=packed) as stream,
                  store.open_output_stream(part, compression=None) as out):
                for fields, _, record in read_records(stream):
                    member = gzip.compress(record, compresslevel=6, mtime=0)
                    out.write(member)
                    rows.append((name, offset, len(member), fields["warc-record-id"],
                                 fields["warc-type"], fields.get("warc-target-uri")))
                    offset += len(member)
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows)
                        rows = []
            store.move(part, f"{folder}/{name}")
            if rows:
                yield pd.DataFrame(rows)

    index = archives.repartition(n, "path").mapInPandas(rewrite, INDEX)
    index.write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def read_archives(index: DataFrame, path: str) -> DataFrame:
    """Read the records that an index lists, each by its offset, and digest their payloads.

    A revisit has the size and digest of the payload it stands for.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = open_folder(path)
        for batch in batches:
            rows = []
            for archive, members in batch.groupby("archive", sort=False):
                with store.open_input_file(f"{folder}/{archive}") as file:
                    for offset, length in zip(members["offset"], members["length"], strict=True):
                        file.seek(offset)
                        record = gzip.decompress(file.read(length))
                        rows.append(_described(record))
            yield pd.DataFrame(rows)

    spread = index.select("archive", "offset", "length").repartition("archive", F.expr("offset div 67108864"))
    return spread.sortWithinPartitions("archive", "offset").mapInPandas(read, RECORD)


def _described(record: bytes) -> tuple:
    fields, payload, _ = next(read_records(io.BytesIO(record)))
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if fields["warc-type"] == "revisit":
        size, digest = int(fields["x-payload-length"]), fields["warc-payload-digest"].split(":")[1]
    return (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"),
            fields.get("warc-refers-to"), size, digest)


def archive_pages(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Archive all pages under ``path`` and report, per page, what the archives hold.

    ``path`` defaults to a new folder in the session's checkpoint folder; it gets the
    crawler-style archives in ``streams`` and the normalised ones in ``records``. Pages
    without id have no record to name and are left out.
    """
    path = path or f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    pages = read_table(spark, base, "pages").where("page_id is not null")
    write_archives(mark_revisits(pages), f"{path}/streams")
    index = normalise_archives(spark, f"{path}/streams", f"{path}/records")
    found = read_archives(index, f"{path}/records")

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"(-?\d+)>$", 1).cast("long")

    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", page("refers_to").alias("refers_to"))
