"""WARC archives compressed with Zstandard: one frame per record and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary.  Records follow,
each in a frame of its own, so a reader can start at any of them.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.common import spread_join, stored

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Spark's text writer ends each row with a separator.  An empty skippable frame
#: (magic number 0x184D2A50, length 0) is one that every Zstandard reader skips.
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
READ_BYTES = 1 << 13
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"


def _record(row, date: str) -> bytes:
    """One record; the HTTP header states the payload's length for revisits too, which leave the payload out."""
    body = b"" if row.refers_to is not None else row.payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    uri = quote(row.uri, safe="%/:=&?~#+!$,;'@()*[]") if row.uri else f"urn:page:{row.record_id}"
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if row.refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{row.record_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{row.digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(body)}",
    ]
    if row.refers_to is not None:
        lines += [
            f"WARC-Refers-To: <urn:page:{row.refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"


def _frames(batches: Iterator[pd.DataFrame], dictionary: bytes, date: str) -> Iterator[pd.DataFrame]:
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    lead = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary] if dictionary else []
    for batch in batches:
        yield pd.DataFrame({"value": lead + [packer.compress(_record(row, date)) for row in batch.itertuples()]})
        lead = []


def train_dictionary(pages: DataFrame, payload: str, most: int = 400, size: int = 32_768) -> bytes:
    """A compression dictionary from at most ``most`` payloads (of each, at most the first 16 KB
    serve as an example); empty if they are too few to train one."""
    column = F.col(payload)
    rows = pages.where(F.length(column) > 0).withColumn("_hash", F.xxhash64(column))
    # Only hashes are put in order; payloads are read for the chosen ones alone.
    edge = rows.select("_hash").orderBy("_hash").limit(most).agg(F.max("_hash")).first()[0]
    chosen = rows.where(F.col("_hash") <= F.lit(edge)).select(F.substring(column, 1, 16_384).alias("p")).limit(most)
    samples = sorted(bytes(r.p) for r in chosen.collect())
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) >= 20 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(
    pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least: int = 100, archive_bytes: int = 1 << 28,
) -> None:
    """Write a record for every row of ``pages`` to archives in the new folder ``path``.

    Of payloads with equal bytes, at least ``least`` of them, the one with the least id
    is a response and the others revisit it; all others are responses.  Rows that repeat
    the least id are all responses.  Null HTML is an empty payload, a null URL becomes
    the record's own name, and a row with a null id is a response called ``null``.  An
    empty table writes no record.  An archive holds about ``archive_bytes`` of payload.
    Other columns are not read.
    """
    content = F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("uri"), content.alias("payload"), F.sha2(content, 256).alias("digest"))
    digests = stored(rows.select("id", "digest", F.octet_length("payload").alias("size")), "digests")
    first = (
        digests.where(F.col("size") >= least).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("digest", "first")
    )
    refers = spread_join(digests, first, "digest", "id", "left").groupBy("id", "digest").agg(
        F.max(F.when(F.col("id") != F.col("first"), F.col("first"))).cast("string").alias("refers_to")
    )
    total = digests.agg(F.sum("size")).first()[0] or 0
    archives = 1 + int(total // archive_bytes) + pages.sparkSession.sparkContext.defaultParallelism
    # Both sides are dealt alike and only the narrow one is hashed, so payloads move once and
    # are not sorted.  It has a row for every page: when a joined table turns out empty, Spark
    # drops the join and deals the payloads a second time.
    narrow = refers.repartition(archives, "id", "digest").hint("shuffle_hash")
    named = rows.repartition(archives, "id", "digest").join(narrow, ["id", "digest"], "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("null")).alias("record_id"), "uri", "payload", "refers_to", "digest"
    )
    frames = named.mapInPandas(partial(_frames, dictionary=train_dictionary(rows, "payload"), date=date), "value binary")
    frames.select(F.col("value").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def _unpack(content: bytes) -> Iterator[bytes]:
    """The decompressed frames of an archive, one after the other."""
    view, at, dictionary = memoryview(content), 0, None
    while at < len(view):
        magic = int.from_bytes(view[at : at + 4], "little")
        if magic >> 4 == 0x184D2A5:
            length = int.from_bytes(view[at + 4 : at + 8], "little")
            if magic == DICTIONARY_FRAME and at == 0:
                held = bytes(view[8 : 8 + length])
                if held[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may itself be compressed
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                dictionary = zstandard.ZstdCompressionDict(held)
            at += 8 + length
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not frame.eof and at < len(view):
            parts.append(frame.decompress(view[at : at + READ_BYTES]))
            at += READ_BYTES
        if not frame.eof:
            raise zstandard.ZstdError("the archive ends within a record")
        at = min(at, len(view)) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of one record; ``problem`` says which header or length is wrong, if any."""
    head, found, block = record.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    name = lambda key: headers[key].strip("<>").removeprefix("urn:page:") if key in headers else None
    out = {
        "record_id": name("warc-record-id"), "record_type": headers.get("warc-type"), "target_uri": headers.get("warc-target-uri"),
        "refers_to": name("warc-refers-to"), "payload_bytes": None, "payload_digest": None, "payload": None, "problem": None,
    }
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in headers]
    length = headers.get("content-length", "")
    if not first.startswith("WARC/1.") or not found:
        return out | {"problem": "no WARC header"}
    if missing:
        return out | {"problem": f"missing {', '.join(missing)}"}
    if not length.isdecimal() or len(block) != int(length) + 4 or not block.endswith(b"\r\n\r\n"):
        return out | {"problem": f"length {length} differs from the {max(0, len(block) - 4)} bytes present"}
    if headers["warc-type"] not in ("response", "revisit"):
        return out
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    stated = [v for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")[1:]) if k.strip().lower() == b"content-length"]
    size = int(stated[0]) if stated and stated[0].strip().isdigit() else len(payload)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    if headers["warc-type"] == "revisit":
        return out | {"payload_bytes": size, "payload_digest": digest}
    actual = hashlib.sha256(payload).hexdigest()
    problem = "payload length" if size != len(payload) else "payload digest" if digest and digest != actual else None
    return out | {"payload_bytes": len(payload), "payload_digest": actual, "payload": payload, "problem": problem}


def _read(batches: Iterator[pd.DataFrame], payloads: bool) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in RECORD.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            rows, held = [], 0
            try:
                for record in _unpack(content):
                    rows.append(parse_record(record) | ({} if payloads else {"payload": None}))
                    held += len(record) * payloads + 500
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            except zstandard.ZstdError as error:
                rows.append({"problem": f"cannot be decompressed: {error}"})
            yield pd.DataFrame(rows, columns=columns)


def read_archives(spark, path: str, payloads: bool = True) -> DataFrame:
    """A row for every record of the archives in ``path``.

    Headers, lengths and digests are checked; a record that fails keeps its row and
    says why in ``problem``.  An archive damaged midway gives the records before the
    damage and one row with the problem.  Revisits state the length and digest of the
    payload they refer to and have none of their own.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInPandas(partial(_read, payloads=payloads), RECORD)
