"""WARC archives of web pages, compressed record by record with a shared dictionary.

An archive starts with a skippable Zstandard frame that holds a dictionary
built from the archive's own first records. Every record follows as a frame of
its own, so one can be read without the others. Pages whose payload another
page already holds become revisit records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.rows import with_row
from stockyard.session import checkpoint_root, is_local, local_path

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112_640
#: Uncompressed bytes of the first records that the dictionary is built from, and of a whole archive.
SAMPLE_BYTES, ARCHIVE_BYTES = 4 << 20, 256 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Write ``pages(page_id, url, html)`` below ``folder``; returns ``(path, records)`` of the archives.

    The payload is the html in UTF-8, empty if null. Of equal payloads of at
    least ``least_bytes`` the one with the smallest ``page_id`` is a response
    and the rest are revisits of it; of repeated rows one is the response, and
    a null id comes last. ``pages`` is read twice. Archives get new names, so a task that
    is run again never spoils another's; only files in the result count.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = with_row(pages.select("page_id", "url", "html")).select("row", "doc.*")
    rows = rows.select("row", "page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    order = F.struct(F.col("page_id").isNull(), "page_id", "row")
    repeated = (
        rows.where(F.length("payload") >= least_bytes).groupBy("digest")
        .agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
        .select("digest", F.col("first.row").alias("first_row"), F.col("first.page_id").alias("first_page"))
    )
    linked = rows.join(repeated, "digest", "left").withColumn("revisit", F.expr(f"first_row <> row AND length(payload) >= {int(least_bytes)}"))
    linked = linked.withColumns({"payload_bytes": F.length("payload"), "payload": F.when(F.col("revisit"), None).otherwise(F.col("payload"))})
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (_record(r, stamp) for x in batches for r in x.itertuples(index=False))
        for path, n in _archives(records, folder):
            yield pd.DataFrame({"path": [path], "records": [n]})

    return linked.mapInPandas(write, "path string, records long").checkpoint()


def _record(page, stamp: str) -> bytes:
    """One WARC record; the HTTP header keeps the payload's length when a revisit leaves the payload out."""
    name = lambda row: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{stamp}/{row['file']}/{row['at']}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}\r\n\r\n".encode()
    revisit = page.revisit is True or page.revisit == 1
    body = http if revisit else http + page.payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page.row),
        "WARC-Date": stamp,
        "WARC-Target-URI": " ".join((page.url or "").split()) or None,
        "WARC-Page-ID": None if pd.isna(page.page_id) else int(page.page_id),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page.digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": name(page.first_row), "WARC-Refers-To-Page-ID": None if pd.isna(page.first_page) else int(page.first_page)}
    fields["Content-Length"] = len(body)
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), local_path(path)) if is_local(path) else fs.FileSystem.from_uri(path)


def _archives(records: Iterator[bytes], folder: str) -> Iterator[tuple[str, int]]:
    """Write records to archives of about ``ARCHIVE_BYTES``; yields each path and its number of records."""
    store, root = _file_system(folder)
    record = next(records, None)
    while record is not None:
        first, size = [], 0
        while record is not None and size < SAMPLE_BYTES:
            first.append(record)
            size += len(record)
            record = next(records, None)
        dictionary = _dictionary(first)
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        name, n = f"{uuid.uuid4().hex}.warc.zst", len(first)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            held = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held)
            for x in first:
                out.write(packer.compress(x))
            first.clear()
            while record is not None and size < ARCHIVE_BYTES:
                out.write(packer.compress(record))
                size, n = size + len(record), n + 1
                record = next(records, None)
        yield f"{folder}/{name}", n


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records' own bytes where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an archive, one at a time."""
    store, name = _file_system(path)
    with store.open_input_stream(name, compression=None) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary frame")
        held = source.read(size)
        kind = zstandard.DICT_TYPE_FULLDICT if held[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held, dict_type=kind))
        stream = io.BufferedReader(unpacker.stream_reader(source, read_across_frames=True), 1 << 16)
        while line := stream.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"{path} holds no record where one should start")
            fields = {}
            while (line := stream.readline()) != b"\r\n":
                key, _, value = line.decode().partition(":")
                fields[key] = value.strip()
            yield fields, stream.read(int(fields["Content-Length"]))
            stream.read(4)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``: ids, type, address, digest and payload (null for a revisit).

    Archives are dealt to up to as many tasks as the session's shuffles have.
    """
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[dict] = []
        held = 0
        for x in batches:
            for path in x["path"]:
                for fields, content in read_archive(path):
                    rows.append(_page(fields, content))
                    held += len(content)
                    if held > SAMPLE_BYTES:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows)

    return archives.select("path").repartition(tasks, "path").mapInPandas(
        read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    )


def _page(fields: dict[str, str], content: bytes) -> dict:
    head, _, payload = content.partition(b"\r\n\r\n")
    size = int(head.rpartition(b"Content-Length:")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or sha1_base32(payload) != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("WARC-Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind, "payload_digest": digest,
        "payload_bytes": size, "refers_to": number("WARC-Refers-To-Page-ID"), "payload": payload if kind == "response" else None,
    }


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
