"""Web archives: records written, monolithic gzip files normalised, and read back.

Some tools compress a whole archive as one gzip stream, in which no record
can be found without inflating all before it.  The normaliser inflates such a
stream once, writes every record as a gzip member of its own, and beside the
file an index of their offsets.
"""
from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.llm.common import checkpointed, sent_whole_if_small, table
from wellhouse.sources.tables import warehouse_root

GZIP = 16 + zlib.MAX_WBITS
CHUNK = 1 << 20


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else folder)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record of a page.  A revisit keeps the response's HTTP header,
    which tells the payload's length, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             "WARC-Target-URI: " + re.sub(r"[\x00-\x20]", "", url or ""), f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers_of(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")
    return {k.lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines[1:]) if colon}


def inflated_records(source: BinaryIO) -> Iterator[bytes]:
    """The records of a gzip file, inflated once from start to end, whether it
    is one stream or many members."""
    inflate, held = zlib.decompressobj(GZIP), bytearray()
    while chunk := source.read(CHUNK):
        while chunk:
            held += inflate.decompress(chunk)
            chunk = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(GZIP)
        start = 0
        while (head := held.find(b"\r\n\r\n", start)) >= 0:
            end = head + 8 + int(headers_of(bytes(held[start:head]))["content-length"])
            if end > len(held):
                break
            yield bytes(held[start:end])
            start = end
        del held[:start]
    if held:
        raise ValueError("the archive ends within a record")


def normalise(source: BinaryIO, target: BinaryIO, level: int = 3) -> list[tuple[int, int]]:
    """Rewrite an archive with one gzip member for each record; returns the
    offset and length of every member."""
    index, offset = [], 0
    for one in inflated_records(source):
        deflate = zlib.compressobj(level, zlib.DEFLATED, GZIP)
        member = deflate.compress(one) + deflate.flush()
        target.write(member)
        index.append((offset, len(member)))
        offset += len(member)
    return index


def write_archives(pages: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write rows of ``page_id``, ``url``, ``html``, ``digest``, ``refers_to`` as
    monolithic archives, one for each partition; returns their paths."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = storage(folder)
        system.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"  # another attempt writes another file
        deflate, rows = zlib.compressobj(level, zlib.DEFLATED, GZIP), 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                numbers = batch[["page_id", "refers_to"]].astype("Int64").astype(object)
                for page, to, url, html, digest in zip(numbers["page_id"], numbers["refers_to"], batch["url"],
                                                       batch["html"], batch["digest"]):
                    out.write(deflate.compress(record(None if page is pd.NA else page, url, (html or "").encode(),
                                                      digest, None if to is pd.NA else to)))
                    rows += 1
            out.write(deflate.flush())
        yield pd.DataFrame({"path": [path] if rows else []}, dtype=str)

    return checkpointed(pages.select("page_id", "url", "html", "digest", "refers_to").mapInPandas(write, "path string"))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive of ``path`` into ``<name>.members.warc.gz`` with a
    sidecar index ``<name>.members.idx``, a line of JSON for each record.
    Returns the index: ``path``, ``offset``, ``length``."""
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = storage(folder)
        for batch in batches:
            for path in batch["path"]:
                name = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.members"
                with (system.open_input_stream(path, compression=None) as source,
                      system.open_output_stream(f"{name}.warc.gz", compression=None) as target):
                    index = normalise(source, target)
                with system.open_output_stream(f"{name}.idx", compression=None) as sidecar:
                    sidecar.write("".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in index).encode())
                yield pd.DataFrame(index, columns=["offset", "length"]).assign(path=f"{name}.warc.gz")

    return checkpointed(archives.mapInPandas(rewrite, "offset long, length long, path string"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read every indexed member alone and describe its record."""
    def page(uri: str | None) -> int | None:
        number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = storage(folder)
        for batch in batches:
            rows = []
            for path, members in batch.groupby("path", sort=False):
                with system.open_input_file(path) as source:
                    for offset, length in zip(members["offset"].tolist(), members["length"].tolist()):
                        head, _, rest = zlib.decompress(source.read_at(length, offset), GZIP).partition(b"\r\n\r\n")
                        own = headers_of(head)
                        http, _, payload = rest[:int(own["content-length"])].partition(b"\r\n\r\n")
                        size, digest = int(headers_of(http)["content-length"]), own["warc-payload-digest"][7:]
                        if own["warc-type"] == "response" and (
                                len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"damaged record at {path}:{offset}")
                        rows.append((page(own["warc-record-id"]), size, digest, own["warc-type"],
                                     page(own.get("warc-refers-to"))))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Archive pages under ``folder`` and return what the archives hold.

    Of pages (``page_id``, ``url``, ``html``) with equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest id is stored as a response
    and the others as revisits of it; rows that repeat that id are responses
    too, and so are all smaller payloads.  A null ``html`` is an empty payload,
    a null ``url`` an empty one; a null id is kept and never referred to.
    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``; other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    repeated = (pages.where(F.col("size") >= least_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    typed = pages.join(sent_whole_if_small(repeated.drop("rows")), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    return read_records(normalise_archives(write_archives(typed, folder), folder), folder)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives in the session's shared folder and read back."""
    folder = f"{warehouse_root(spark)}/archives-{uuid.uuid4().hex[:12]}"
    return archive_pages(table(spark, sf_dir, "pages", "page_id", "url", "html"), folder)
