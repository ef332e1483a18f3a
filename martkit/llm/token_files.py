"""Token-id files that can be read in part: independent Zstandard frames and a seek table.

A file is a row of frames, each with the ids of whole documents and a checksum of its own.
Two skippable frames end it: a directory (each document's key and number of ids) and a seek
table in the public Zstandard seekable format, so any Zstandard tool can unpack the file and
a reader that wants some documents unpacks only their frames.  Ids are little-endian unsigned
32-bit integers.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from struct import pack, unpack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.bpe import TOGETHER, Encoder
from martkit.llm.storage import file_system, shared_folder, stored

FRAME_BYTES = 1 << 20
_DIRECTORY, _SEEK_TABLE, _END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("key", "<i8"), ("ids", "<u8")])


def write_file(out, documents: Iterable[tuple[int, bytes]], frame_bytes: int = FRAME_BYTES) -> tuple[int, int]:
    """Write ``(key, ids)`` documents to the open binary file ``out``; returns their number and
    that of their ids.  A frame is closed once it has ``frame_bytes``."""
    pack_frame = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
    table, directory, frame, size = [], [], [], 0

    def close() -> None:
        data = b"".join(frame)
        packed = pack_frame(data)
        out.write(packed)
        table.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        frame.clear()

    for key, ids in documents:
        directory.append((key, len(ids) // 4))
        frame.append(ids)
        size += len(ids)
        if size >= frame_bytes:
            close()
            size = 0
    if frame:
        close()
    listing = np.array(directory, _DOCUMENT)
    body = pack_frame(listing.tobytes())
    out.write(pack("<II", _DIRECTORY, len(body) + 4) + body + pack("<I", len(body)))
    entries = np.array(table, _ENTRY).tobytes()
    out.write(pack("<II", _SEEK_TABLE, len(entries) + 9) + entries + pack("<IBI", len(table), 0x80, _END))
    return len(directory), int(listing["ids"].sum())


def read_file(source, keys: set[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """``(key, ids)`` of the documents with one of ``keys`` (None: of all), in file order.

    ``source`` is an open, seekable binary file.  Only frames that hold a wanted document are
    read; a frame whose checksum does not fit raises ``ValueError``.
    """
    end = source.seek(0, os.SEEK_END)
    source.seek(end - 9)
    frames, _, magic = unpack("<IBI", source.read(9))
    if magic != _END:
        raise ValueError("no seek table at the end of the file")
    at = end - 9 - frames * _ENTRY.itemsize
    source.seek(at)
    table = np.frombuffer(source.read(frames * _ENTRY.itemsize), _ENTRY)
    source.seek(at - 12)
    size, = unpack("<I", source.read(4))
    source.seek(at - 12 - size)
    unpack_frame = zstandard.ZstdDecompressor().decompress
    listing = np.frombuffer(unpack_frame(source.read(size)), _DOCUMENT)

    ends = np.cumsum(listing["ids"] * 4, dtype=np.int64)
    at, done, first = 0, 0, 0
    for packed, length, checksum in table.tolist():
        # Documents without ids at the seam go with the earlier frame.
        last = int(np.searchsorted(ends, done + length, "right"))
        wanted = [i for i in range(first, last) if keys is None or int(listing["key"][i]) in keys]
        if wanted:
            source.seek(at)
            data = unpack_frame(source.read(packed))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                raise ValueError("a frame does not fit its checksum")
            for i in wanted:
                stop = int(ends[i]) - done
                yield int(listing["key"][i]), data[stop - int(listing["ids"][i]) * 4:stop]
        at, done, first = at + packed, done + length, last


class LibraryEncoder(Encoder):
    """Lets the tokenizer library cut and encode, once for each word it has not seen lately."""

    keep = 900_000

    def __init__(self, tokenizer):
        # The fast form leaves out where in the text each token stands.
        super().__init__(lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        #: Whether a token starts with a space or line feed, which byte-level vocabularies write as letters.
        self.opens = {mark: np.array([name[:1] == letter for name in names]) for mark, letter in ((" ", "\u0120"), ("\n", "\u010a"))}

    def whole(self, text: str) -> bytes:
        ids = self.pieces.encode(text)
        return pack(f"<{len(ids)}I", *ids)

    def together(self, words: list[str], mark: str) -> Iterator[bytes]:
        """Many words at once, which costs much less than one by one.

        They are letters alone, so a token that starts with the mark starts a word.
        """
        skip = 4 * (mark == "\n")
        for at in range(0, len(words), TOGETHER):
            ids = np.array(self.pieces.encode(mark + mark.join(words[at:at + TOGETHER])), "<u4")
            starts = (4 * np.flatnonzero(self.opens[mark][ids])).tolist()
            data = ids.tobytes()
            yield from (data[a + skip:b] for a, b in pairwise([*starts, len(data)]))


@lru_cache(2)
def _encoder(path: str) -> LibraryEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return LibraryEncoder(tokenizer)


def _encoded(batches: Iterable[pa.RecordBatch], encoder: LibraryEncoder, end: bytes) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        keys, texts = batch.columns
        yield from ((key, ids + end) for key, ids in zip(keys.to_pylist(), encoder.column(texts)))


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode every text with the tokenizer file, end each document with ``end_id``, and write
    token-id files in ascending order of the integer ``key``.

    Returns the list of files: ``(file, first_key, documents, ids)``.  A task that runs again
    writes a file of another name, and only those in the list count.  NULL texts are empty;
    rows without a key are left out; rows that repeat a key follow each other.
    """
    folder = shared_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_path), pack("<I", end_id)
        rows = _encoded(batches, encoder, end)
        start = next(rows, None)
        if start is None:
            return
        files, path = file_system(f"{folder}/{uuid.uuid4().hex}.ids.zst")
        files.create_dir(os.path.dirname(path), recursive=True)
        with files.open_output_stream(path, compression=None) as out:
            count, ids = write_file(out, chain([start], rows))
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{os.path.basename(path)}"], "first_key": [start[0]],
                                          "documents": [count], "ids": [ids]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key IS NOT NULL")
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(write, "file string, first_key long, documents long, ids long"), "token-files")


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, start, ids)`` of every document in the listed files: ``start`` is how many ids
    stand before it in all files together, ``ids`` holds its own as binary."""
    before = Window.orderBy("first_key", "file").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*map(pa.Array.to_pylist, batch.columns)):
                system, path = file_system(file)
                rows, size = [], 0
                with system.open_input_file(path) as source:
                    for number, ids in read_file(source):
                        rows.append((number, start, ids))
                        start += len(ids) // 4
                        size += len(ids)
                        if size > 16 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    count = max(1, files.count())
    return listed.repartition(count, "file").mapInArrow(read, "key long, start long, ids binary") \
                 .withColumnRenamed("key", key)


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    keys, starts, ids = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(ids, pa.binary())], ["key", "start", "ids"])
