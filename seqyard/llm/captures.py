"""Web captures in WARC files with a two-level index.

Records are compressed one by one, so each can be read alone by its file, offset and length.  The
index sorts captures by their URL with the host reversed (``org,example)/path``), which keeps a site's
pages together.  Sorted entries lie in compressed blocks, and a sparse directory holds the first key
of each block.  A lookup searches the directory, reads one block, and then reads only the records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_dir
from ..sources.paths import filesystem
from .work import table, text_or_empty, whole_groups, written

BLOCK_ENTRIES = 1000
PLACE = "file string, offset bigint, length bigint"
URL = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?s)(.*)$"


def url_key(url: Column) -> Column:
    """The URL with its host reversed and in lower case; null gives the key of an empty URL."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, URL, 1))
    return F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), F.regexp_extract(url, URL, 2))


def member(data: bytes) -> bytes:
    """``data`` as one gzip member; members can be joined and read alone."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page: str, url: str, payload: bytes, digest: str, original: str | None) -> bytes:
    """A WARC record.  With ``original`` it is a revisit: headers only, and the page it refers to."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = {"WARC-Type": "response"} if original is None else {
        "WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{original}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    body = answer + (payload if original is None else b"")
    head = kind | {
        "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda lines: dict(x.decode().split(": ", 1) for x in lines.split(b"\r\n")[1:])
    warc = fields(head)
    answer, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(answer), payload


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_archives(pages: DataFrame, folder: str, page: str = "page_id", url: str = "url",
                   html: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write one record for each row of ``pages`` below ``folder``; returns their keys and places.

    Of records with equal payloads of at least ``revisit_bytes``, those with the smallest page id
    hold the payload and all others refer to it.  Null html is an empty payload.  A repeated row
    gives a record of its own, of the same kind.  Other columns are ignored.
    """
    rows = pages.select(F.col(page).alias("page"), text_or_empty(url).alias("url"),
                        text_or_empty(html).cast("binary").alias("payload")).withColumn("sha", F.sha1("payload"))
    first = written(rows.groupBy("sha").agg(F.min("page").alias("first")), "payloads")
    refers = F.when((F.octet_length("payload") >= revisit_bytes) & (F.col("page") != F.col("first")), F.col("first"))
    rows = rows.join(first, "sha").select(
        F.coalesce(F.col("page").cast("string"), F.lit("")).alias("page"), "url", url_key(F.col("url")).alias("key"), "payload",
        refers.cast("string").alias("original"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = filesystem(folder)
        path, out, offset = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or store.open_output_stream(path, compression=None)
            places = []
            for r in batch.itertuples():
                data = member(record(r.page, r.url, r.payload, base32_sha1(r.payload), r.original))
                out.write(data)
                places.append((r.key, path, offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(places, columns=["key", "file", "offset", "length"])
        if out:
            out.close()

    return written(rows.mapInPandas(write, f"key string, {PLACE}"), "captures")


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write sorted index files; returns one row for each: its path, its first and last key, and the
    place of its block directory, which follows the blocks."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = filesystem(folder)
        path, out, offset = f"{root}/{uuid.uuid4().hex}.index", None, 0
        directory, last = [], ""
        for batch in batches:
            out = out or store.open_output_stream(path, compression=None)
            for start in range(0, len(batch), BLOCK_ENTRIES):
                entries = batch.iloc[start:start + BLOCK_ENTRIES]
                data = zlib.compress(json.dumps([entries[c].tolist() for c in entries]).encode())
                out.write(data)
                directory.append((entries["key"].iloc[0], offset, len(data)))
                offset, last = offset + len(data), entries["key"].iloc[-1]
        if out:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
            out.close()
            yield pd.DataFrame([(path, directory[0][0], last, offset, len(data))],
                               columns=["part", "first_key", "last_key", "at", "size"])

    order = ["key", "file", "offset"]
    sorted_captures = captures.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "file", "offset", "length")
    return written(sorted_captures.mapInPandas(write, "part string, first_key string, last_key string, at bigint, size bigint"), "index")


def find(urls: DataFrame, index: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """Places of all captures of the given URLs; a URL without captures gives no row.

    Only the list of index files is on every executor: one entry for each task that wrote the index.
    """
    parts = sorted((r.first_key.encode(), r.last_key.encode(), r.part, r.at, r.size)
                   for r in index.collect())
    firsts, lasts = [p[0] for p in parts], [p[1] for p in parts]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(n, k) for k in batch["key"]
                    for n in range(bisect_left(lasts, k.encode()), bisect_right(firsts, k.encode()))]
            yield pd.DataFrame(rows, columns=["n", "key"]).astype({"n": "int64"})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = filesystem(folder)
        for asked in whole_groups(batches, ["n"]):
            _, _, path, at, size = parts[int(asked["n"].iloc[0])]
            wanted = [k.encode() for k in asked["key"]]
            with store.open_input_file(path) as part:
                directory = json.loads(zlib.decompress(part.read_at(size, at)))
                starts = [k.encode() for k, _, _ in directory]
                blocks: dict[int, set[bytes]] = {}
                for k in wanted:
                    for b in range(max(bisect_left(starts, k) - 1, 0), bisect_right(starts, k)):
                        blocks.setdefault(b, set()).add(k)
                for b, keys in sorted(blocks.items()):
                    _, offset, length = directory[b]
                    entries = pd.DataFrame(dict(zip(("key", "file", "offset", "length"),
                                                    json.loads(zlib.decompress(part.read_at(length, offset))))))
                    yield entries[[k.encode() in keys for k in entries["key"]]]

    keys = urls.select(url_key(F.col(url)).alias("key")).distinct()
    routed = keys.mapInPandas(route, "n bigint, key string").repartition("n").sortWithinPartitions("n", "key")
    return routed.mapInPandas(search, f"key string, {PLACE}")


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """Read the records at ``places``: page id, URL, kind, the page a revisit refers to, size and digest
    of the full payload, and the payload, which is null in revisits."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = filesystem(folder)
        number = lambda s: s.removeprefix("<urn:page:").removesuffix(">") or None
        for batch in batches:
            for path, own in batch.groupby("file"):
                rows = []
                with store.open_input_file(path) as archive:
                    for r in own.itertuples():
                        warc, answer, payload = parse(zlib.decompress(archive.read_at(r.length, r.offset), 31))
                        full = warc["WARC-Type"] == "response"
                        digest = base32_sha1(payload) if full else warc["WARC-Payload-Digest"].removeprefix("sha1:")
                        if f"sha1:{digest}" != warc["WARC-Payload-Digest"]:
                            raise ValueError(f"damaged record at {r.offset} of {path}")
                        rows.append((number(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], warc["WARC-Type"],
                                     None if full else number(warc["WARC-Refers-To"]),
                                     len(payload) if full else int(answer["Content-Length"]), digest, payload if full else None))
                yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    near = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    records = near.mapInPandas(read, "page_id string, url string, record_type string, refers_to string, payload_bytes bigint, "
                                     "payload_digest string, payload binary")
    return records.withColumns({c: F.col(c).cast("bigint") for c in ("page_id", "refers_to")})


def pages_through_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC files, look every URL up in their index, and read the records back."""
    pages = spark.read.parquet(table(tables_dir, "pages"))
    folder = job_dir(spark, "captures")
    index = build_index(write_archives(pages, folder), folder)
    return read_records(find(pages, index, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
