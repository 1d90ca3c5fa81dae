"""Web archives in WARC format, compressed record by record with a shared Zstandard dictionary.

Every archive file opens with a skippable frame that holds the dictionary, followed by one frame
per record, so a reader can start at any record and still profit from what records share.
Payloads that repeat are stored once; the other records refer to that one (revisits).
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.sources.storage import stored

DICTIONARY_MAGIC = 0x184D2A5D
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_FILE_BYTES = 1 << 30


def record_bytes(page_id: int | None, url: str | None, payload: bytes | None, about: dict[str, str], date: str) -> bytes:
    """One WARC record; ``payload`` None makes it a revisit, which has no content."""
    head = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url or ""),
        "Page-ID": "" if page_id is None else str(page_id),
        **about,
    }
    block = b""
    if payload is None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    else:
        head["Content-Type"] = "application/http;msgtype=response"
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A dictionary of what ``samples`` share; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, sample_rows: int = 400) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archive files under ``folder``; lists the files.

    Of records with equal payloads of at least ``least_revisit_bytes``, the one with the largest
    page id holds the payload. Null html is an empty payload. Rows equal in id and payload each
    hold it. The dictionary is learned from about ``sample_rows`` pages, chosen by their ids, 20,000
    characters of each. Files
    of failed tasks are not listed. An empty table gives no files.
    """
    body = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", body.alias("html"), F.sha1(body.cast("binary")).alias("sha1"))
    # About as many pages as wanted have a hash this low, so only those ever leave their tasks.
    share = min(1.0, sample_rows / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 32)) < F.lit(int(share * (1 << 32))))
    sample = chosen.select("page_id", F.substring(body, 1, 20_000).alias("html")).limit(2 * sample_rows)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = train_dictionary([record_bytes(r[0], "", r[1].encode("utf-8", "surrogatepass"), {}, date) for r in sorted(sample.collect())])
    holders = records.groupBy("sha1").agg(F.max("page_id").alias("holder"))
    large = F.octet_length("html") >= least_revisit_bytes
    refers = F.when(large & ~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    records = records.join(holders, "sha1").select("page_id", "url", "html", refers.alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        task, out, written, files = TaskContext.get(), None, 0, []
        for batch in batches:
            for page_id, url, html, refers_to in batch[["page_id", "url", "html", "refers_to"]].astype(object).itertuples(index=False):
                if out is None or written > _FILE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{len(files)}.warc.zst"
                    files.append(name)
                    out, written = store.open_output_stream(f"{root}/{name}", compression=None), 0
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                payload = html.encode("utf-8", "surrogatepass")
                about = {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Payload-Length": str(len(payload))}
                revisit = not pd.isna(refers_to)
                if revisit:
                    about["Refers-To-Page-ID"] = str(int(refers_to))
                own_id = None if pd.isna(page_id) else int(page_id)
                frame = compressor.compress(record_bytes(own_id, url, None if revisit else payload, about, date))
                written += out.write(frame) or len(frame)
        if out is not None:
            out.close()
        yield pd.DataFrame({"file": files}, dtype=object)

    return stored(records.mapInPandas(write, "file string"), "archives")


def archive_records(data: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of every record of an archive file, in order."""
    magic, size = struct.unpack("<II", data.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = data.read(size)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    frames = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 20)
    while stream.readline():
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        content = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, content


def read_archives(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """One row per record: ``page_id, url, html, payload_bytes, payload_digest, record_type, refers_to``.

    A response's size and digest come from its content; a revisit has null html, and its headers
    tell the size and digest of the payload that it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as data:
                    for head, content in archive_records(data):
                        payload = content.partition(b"\r\n\r\n")[2]
                        response = head["WARC-Type"] == "response"
                        size = len(payload) if response else int(head["Payload-Length"])
                        digest = payload_digest(payload) if response else head["WARC-Payload-Digest"].removeprefix("sha1:")
                        html = payload.decode("utf-8", "surrogatepass") if response else None
                        whole = lambda key, head=head: int(head[key]) if head.get(key) else None
                        rows.append((whole("Page-ID"), head["WARC-Target-URI"], html, size, digest, head["WARC-Type"], whole("Refers-To-Page-ID")))
                        held += len(content)
                        if held > 16 << 20:
                            yield frame(rows)
                            rows, held = [], 0
                yield frame(rows)

    schema = "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [c.split()[0] for c in schema.split(", ")]
    frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
    return files.repartition("file").mapInPandas(read, schema)
