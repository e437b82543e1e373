"""Web archives (WARC) in Zstandard frames, written and read by Spark.

An archive starts with a skippable frame that holds a compression dictionary.
One frame per record follows. Spark's text writer stores the frames, so files
appear by its commit protocol in any storage it can write to; the line
separator it puts after each frame is an empty skippable frame, which readers
pass over."""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.llm.text import slices

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: The dictionary is trained on this many pages at most, of up to this many bytes each.
SAMPLE_PAGES, SAMPLE_PAGE_BYTES, DICTIONARY_BYTES = 256, 32_768, 65_536
BLOCK_BYTES, CHUNK_BYTES = 4 << 20, 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:x-record:"

RECORD_SCHEMA = ("archive string, record_key string, record_type string, url string, payload binary, "
                 "payload_bytes long, payload_digest string, refers_to string, problem string")


def _record(kind: str, key: str, url: str | None, size: int, digest: str, date: str, payload: bytes = b"",
            refers_to: str | None = None) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    name = f"{RECORD_URN}{quote(key, safe='')}"
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
        "WARC-Target-URI": name if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_URN}{quote(refers_to, safe='')}>"}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, payload, b"\r\n\r\n"])


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _compress_responses(dictionary: bytes, date: str):
    """Frames of response records, so that the shuffle that follows moves compressed pages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _compressor(dictionary)
        for part in slices(batches, 5, BLOCK_BYTES):
            frames = [compressor.compress(_record("response", key, url, size, digest, date, payload))
                      for key, url, size, digest, _, payload in zip(*(c.to_pylist() for c in part.columns))]
            yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(frames, pa.binary())],
                                             [*part.schema.names[:5], "frame"])
    return run


def _lay_out(dictionary: bytes, date: str):
    """The frames of one archive: the dictionary, then a record each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _compressor(dictionary)
        if dictionary:
            yield pa.RecordBatch.from_arrays(
                [pa.array([struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary])], ["frame"])
        for part in slices(batches, 4, BLOCK_BYTES):
            frames = [frame if original is None else compressor.compress(
                          _record("revisit", key, url, size, digest, date, refers_to=original))
                      for key, url, size, digest, frame, original in zip(*(c.to_pylist() for c in part.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    return run


def train_dictionary(rows: DataFrame, key: str, payload: str) -> bytes:
    """A compression dictionary from a bounded sample of pages; empty if there are too few.

    It affects the size of the archives alone, never what they hold."""
    sample = rows.where(F.octet_length(payload).between(64, SAMPLE_PAGE_BYTES)).select(
        F.xxhash64(F.col(key).cast("string")).alias("h"), F.col(payload).cast("binary").alias("p"))
    # Hashes alone find the sample's bound; ordering whole pages would send that many from every task.
    last = sample.select("h").orderBy("h").limit(SAMPLE_PAGES).agg(F.max("h")).first()[0]
    pages = [bytes(row.p) for row in sample.where(F.col("h") <= F.lit(last)).orderBy("h").limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pages).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(rows: DataFrame, key: str, url: str, payload: str, folder: str, min_revisit_bytes: int = 1000,
                   date: str | None = None) -> None:
    """Write one record per row to archives in ``folder``, which must not exist.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the largest key is stored in full as a response, and others become
    revisits that refer to it. Smaller payloads are always stored. A null
    payload is an empty one, a null URL is replaced by the record's name, and a
    null key is written as an empty one. Rows with equal keys and payloads are
    all stored."""
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = train_dictionary(rows, key, payload)
    full = rows.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                       F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    described = full.select("key", "url", F.length("payload").cast("long").alias("size"),
                            F.sha1("payload").alias("digest"), F.unhex(F.sha2("payload", 256)).alias("same"), "payload")
    originals = described.where(F.col("size") >= min_revisit_bytes).groupBy("same").agg(
        F.max("key").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").select("same", "original")
    text_key = F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key")
    frames = described.select(text_key, "url", "size", "digest", "same", "payload").mapInArrow(
        _compress_responses(dictionary, date), "key string, url string, size long, digest string, same binary, frame binary")
    other = F.when(F.col("original").cast("string") != F.col("key"), F.col("original").cast("string"))
    # Adaptive execution cuts and joins partitions to its advisory size, so no archive grows with the table.
    records = frames.join(originals, "same", "left").select("key", "url", "size", "digest", "frame", other).hint("rebalance")
    laid_out = records.mapInArrow(_lay_out(dictionary, date), "frame binary")
    laid_out.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(folder)


def _frames(data: memoryview) -> Iterator[tuple[int, bytes | None]]:
    """The offset and content of each record's frame; None where the rest can't be decoded."""
    at, dictionary = 0, None
    while at < len(data):
        if len(data) - at < 8:
            yield at, None
            return
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE_MAGICS:
            if at == 0 and magic == DICTIONARY_MAGIC:
                held = bytes(data[8:8 + size])
                if held[:4] == struct.pack("<I", FRAME_MAGIC):
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                dictionary = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        start, content = at, []
        try:
            decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
            while not decoder.eof and at < len(data):
                chunk = data[at:at + CHUNK_BYTES]
                content.append(decoder.decompress(chunk))
                at += len(chunk) - len(decoder.unused_data)
        except zstandard.ZstdError:
            yield start, None
            return
        yield start, b"".join(content) if decoder.eof else None


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_record(data: bytes | None) -> dict:
    """The fields of one record. ``problem`` tells what its headers, lengths or digest break, if anything."""
    if data is None:
        return {"problem": "the frame is damaged or cut off"}
    head, gap, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    if not head.startswith(b"WARC/1.") or not gap:
        return {"problem": "no record header"}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if missing:
        return {"problem": f"no {sorted(missing)[0]}"}
    found = {"record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
             "record_key": unquote(fields["warc-record-id"].strip("<>").removeprefix(RECORD_URN)),
             "refers_to": None, "problem": None}
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return found | {"problem": "the content length is wrong"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _headers(http).get("content-length", "")
    declared = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    found |= {"payload": payload, "payload_bytes": int(size) if size.isdigit() else len(payload),
              "payload_digest": base64.b32decode(declared).hex() if len(declared) == 32 else None}
    if found["record_type"] == "revisit":
        target = fields.get("warc-refers-to")
        return found | {"refers_to": target and unquote(target.strip("<>").removeprefix(RECORD_URN)),
                        "payload": None, "problem": None if target else "no warc-refers-to"}
    if found["payload_bytes"] != len(payload):
        return found | {"problem": "the payload length is wrong"}
    if found["payload_digest"] != hashlib.sha1(payload).hexdigest():
        return found | {"problem": "the payload digest is wrong"}
    return found


def _read(with_payload: bool):
    schema = pa.schema([("archive", pa.string()), ("record_key", pa.string()), ("record_type", pa.string()),
                        ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.string()), ("problem", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for offset, data in _frames(memoryview(content.as_buffer())):
                    row = parse_record(data)
                    if row["problem"]:
                        row["problem"] += f" at byte {offset}"
                    if not with_payload:
                        row["payload"] = None
                    size += len(row.get("payload") or b"")
                    rows.append(row | {"archive": path.as_py()})
                    if size > BLOCK_BYTES or len(rows) >= 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of all archives in ``folder``, with its fields and, if wanted, payload.

    Lengths and digests of stored payloads are compared with the headers. A
    record that breaks a rule is returned with its ``problem``; what follows a
    damaged frame in the same archive can't be read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(_read(with_payload), RECORD_SCHEMA)
