"""WARC archives: writing pages as records, and reading them in parallel by boundary chains.

Every record tells its length, so it points to the next one; but a task that starts in the
middle of a file sees only bytes, and a payload may contain what looks like a record.  So each
task lists every place in its part that could start a record and where the chain from there
leaves the part.  Pointer jumping from the start of each file then finds, in a number of steps
logarithmic in its parts, the one place where the true chain enters each part.  Records are
read from there on, and look-alikes inside payloads are never reached.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import file_system, shared_folder, stored

MAGIC = b"WARC/1.1\r\n"
PART_BYTES = 32 << 20
#: Longer headers are not searched for their end.
MOST_HEADER = 4 << 20
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MARKS = re.compile(rb"(WARC/1\.1)(?=\r\n)|\r\nContent-Length: ([^\r]*)(?=\r\n)|\r\n(?=\r\n)")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(page: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit of the record of page ``first``."""
    lines = [f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url))
    block = _HTTP
    if first is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_PROFILE}"]
    return MAGIC + "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page; returns the list of archives: ``(file, size)``.

    Of equal payloads of at least LEAST_REVISIT bytes the page with the smallest key is a
    response and the others refer to it.  NULL html is an empty payload.  Rows without a key
    are left out.  A task that runs again writes another file; only those listed count.
    """
    folder, date = shared_folder(pages.sparkSession, "warc"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest")).filter("page IS NOT NULL")
    firsts = rows.filter(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest") \
                 .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    rows = rows.join(stored(firsts, "revisits"), "digest", "left") \
               .select("page", "url", "payload", "digest", F.expr("nullif(first, page)").alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = None, 0
        for batch in batches:
            for values in zip(*batch.columns):
                if out is None:
                    system, path = file_system(f"{folder}/{uuid.uuid4().hex}.warc")
                    system.create_dir(os.path.dirname(path), recursive=True)
                    out = system.open_output_stream(path, compression=None)
                size += out.write(record(*(v.as_py() for v in values), date))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{os.path.basename(path)}"], "size": [size]})

    return stored(rows.mapInArrow(write, "file string, size long"), "archives")


class Archive:
    """Reads records at given places; ``ahead`` bytes are fetched at a time."""

    def __init__(self, file: str, ahead: int):
        system, path = file_system(file)
        self.source, self.ahead = system.open_input_file(path), ahead
        self.size, self.at, self.data = self.source.size(), 0, b""

    def bytes(self, start: int, count: int) -> bytes:
        if start < self.at or start + count > self.at + len(self.data):
            self.at, self.data = start, self.source.read_at(max(0, min(max(count, self.ahead), self.size - start)), start)
        return self.data[start - self.at:start - self.at + count]

    def header(self, at: int) -> tuple[dict[str, str], int, int] | None:
        """Fields, start of the block and start of the next record; None if none starts at ``at``."""
        length = 4096
        while (stop := (head := self.bytes(at, min(length, self.size - at))).find(b"\r\n\r\n")) < 0:
            if at + length >= self.size or length >= MOST_HEADER or not head.startswith(MAGIC):
                return None
            length *= 4
        fields = dict(line.split(": ", 1) for line in head[len(MAGIC):stop].decode("utf-8", "replace").split("\r\n")
                      if ": " in line)
        count = fields.get("Content-Length", "")
        if not head.startswith(MAGIC) or not re.fullmatch("[0-9]{1,18}", count):
            return None
        block = at + stop + 4
        after = block + int(count) + 4
        return (fields, block, after) if after <= self.size else None


def successors(data: bytes) -> Iterator[tuple[int, int]]:
    """Every place that could start a record, and where the next record would start.

    Look-alikes that follow each other end at the same blank line and share the last length
    before it, so one pass serves them all.
    """
    starts, measured, length = [], 0, b""
    for mark in _MARKS.finditer(data):
        if mark[1]:
            starts.append(mark.start())
        elif mark[2] is not None:
            measured, length = len(starts), mark[2]
        elif starts:
            if measured and re.fullmatch(b"[0-9]{1,18}", length):
                after = mark.start() + 4 + int(length) + 4
                yield from ((start, after) for start in starts[:measured])
            starts, measured = [], 0


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every possible record start in a part: where the chain from it leaves the part."""
    for batch in batches:
        for file, low, high in zip(*map(pa.Array.to_pylist, batch.columns)):
            archive, ahead = Archive(file, 0), 8192
            # The header of the last record may end after the part.
            while (data := archive.bytes(low, min(high - low + ahead, archive.size - low))).find(b"\r\n\r\n", high - low) < 0 \
                    and high + ahead < archive.size and ahead < MOST_HEADER:
                ahead *= 8
            leaves: dict[int, int] = {}
            for start, end in reversed(list(successors(data))):
                at, after = low + start, low + end
                to = after if after >= high else leaves.get(after)
                if at < high and to is not None and after <= archive.size:
                    leaves[at] = to
            yield pa.RecordBatch.from_pydict({"file": [file] * len(leaves), "at": list(leaves), "to": list(leaves.values())},
                                             schema=pa.schema([("file", pa.string()), ("at", pa.int64()), ("to", pa.int64())]))


def _records(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[pa.RecordBatch]:
    names = ["page", "record_type", "refers_to", "url", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    number = re.compile("<urn:page:(-?[0-9]+)>").fullmatch
    for batch in batches:
        for file, at in zip(*map(pa.Array.to_pylist, batch.columns)):
            archive, high = Archive(file, 4 << 20), (at // part_bytes + 1) * part_bytes
            rows, size = [], 0
            while at < min(high, archive.size):
                fields, block, after = archive.header(at)
                payload = archive.bytes(block, after - 4 - block).partition(b"\r\n\r\n")[2]
                first = number(fields.get("WARC-Refers-To", ""))
                rows.append((int(number(fields["WARC-Record-ID"])[1]), fields["WARC-Type"],
                             first and int(first[1]), fields.get("WARC-Target-URI"), payload))
                size, at = size + len(payload), after
                if size > 16 << 20 or at >= min(high, archive.size):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0


def read_warc(archives: DataFrame, key: str = "page_id", part_bytes: int = PART_BYTES) -> DataFrame:
    """``(key, record_type, refers_to, url, payload)`` of every record in the listed archives, which
    tasks read in parts of ``part_bytes``.

    The payload of a revisit is empty.  A record that does not lead on to another record or to
    the end of its file breaks the chain; reading then fails rather than leave records out.
    """
    spark = archives.sparkSession
    size = archives.agg(F.max("size").alias("most"), F.sum("size").alias("all")).first()
    parts = archives.select("file", "size", F.explode(F.expr(f"sequence(0, size - 1, {part_bytes})")).alias("low")) \
                    .select("file", "low", F.least(F.col("low") + part_bytes, "size").alias("high"))
    tasks = max(1, (size["all"] or 0) // part_bytes, archives.count())
    jumps = stored(parts.repartition(tasks, "file", "low").mapInArrow(_chains, "file string, at long, to long"), "chains")
    entries = archives.select("file", F.lit(0).cast("long").alias("at"))
    for _ in range(math.ceil(math.log2((size["most"] or 0) / part_bytes + 2))):
        entries = stored(entries.unionByName(entries.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))),
                         "entries")
        onward = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("next"))
        ends = jumps.join(onward, ["file", "to"], "left")
        jumps = stored(ends.filter("next IS NOT NULL").select("file", "at", F.col("next").alias("to")), "chains")
    broken = archives.join(entries.withColumnRenamed("at", "size"), ["file", "size"], "left_anti").limit(3).collect()
    if broken:
        raise ValueError(f"the records do not lead to the end of {', '.join(r.file for r in broken)}")
    inside = entries.join(archives, "file").filter("at < size").select("file", "at")
    return inside.repartition(tasks, "file", "at") \
                 .mapInArrow(partial(_records, part_bytes=part_bytes), "page long, record_type string, refers_to long, url string, payload binary") \
                 .withColumnRenamed("page", key)
