"""Token sequences as files of length-delimited binary records.

A record file holds one record per document, in ascending document id:

    length       8 bytes   bytes of data
    length check 4 bytes   masked CRC-32 of the length
    data                   document id (8), bytes per token id (1), token ids
    data check   4 bytes   masked CRC-32 of the data

All numbers are little-endian and unsigned, but for the signed document id.
A document without an id has id 0 and the highest bit of the byte after it set;
such records come first.
An index file beside it holds the 8-byte offset of every record and of the end, so a
reader can take records in any order.  The files of a set follow each other
in id order; their list is a DataFrame, one row per file.

Defined results: a NULL or empty text is a record of the end id alone;
repeated rows are written each; an empty table gives no records; extra columns
are ignored.  The id must be an integer or NULL.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.corpus import stored
from wayline.llm.pieces import PieceMemory, Pieces, groups

FILES_SCHEMA = "path string, file_no int, n_docs bigint, n_tokens bigint"
MASK_DELTA = 0xA282EAD8
NO_ID = 0x80


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checks of checks stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))])


def read_frame(file) -> bytes | None:
    """The next record's data, or None at the end; a damaged record raises."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    data, check = file.read(size), file.read(4)
    if len(data) < size or len(check) < 4 or struct.unpack("<I", check)[0] != masked_crc(data):
        raise ValueError("damaged record data")
    return data


def pack_ids(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Two bytes a token where all ids fit, else four."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    head = struct.pack("<qB", 0, width | NO_ID) if doc_id is None else struct.pack("<qB", doc_id, width)
    return head + ids.astype(f"<u{width}").tobytes()


def unpack_ids(data: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, width = struct.unpack_from("<qB", data)
    return None if width & NO_ID else doc_id, np.frombuffer(data, f"<u{width & ~NO_ID}", offset=9)


class ByteEncoder:
    """A byte-level vocabulary of the ``tokenizers`` library.

    The library encodes each different piece once; texts that name a special
    token go to it whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = PieceMemory(self._encode_pieces)

    def _encode_pieces(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        whole = [any(s in t for s in self.special) for t in texts]
        ids, counts = self.memory(Pieces(["" if w else t for t, w in zip(texts, whole)], spaces=True))
        return [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) if w else x
                for t, w, x in zip(texts, whole, np.split(ids, np.cumsum(counts)[:-1]))]


@functools.lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def write_records(documents: DataFrame, vocabulary: str, folder: str, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, write the record files and return their list.

    ``folder`` is a new folder's path or URI that all executors reach.  A task
    that runs again writes a file of another name; only the listed ones count.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = (rows.withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").drop("tie"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder = byte_encoder(vocabulary)
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"part-{task.partitionId():05d}-{uuid.uuid4().hex[:12]}.records"
        offsets, n_tokens, at = [0], 0, 0
        with store.open_output_stream(f"{base}/{name}") as file:
            for batch in batches:
                doc_ids = batch.column("id").to_pylist()
                texts = [t or "" for t in batch.column("text").to_pylist()]
                for part in groups(texts):
                    for doc_id, ids in zip(doc_ids[part], encoder.encode(texts[part])):
                        record = frame(pack_ids(doc_id, np.append(ids, np.uint32(end_id))))
                        file.write(record)
                        at += len(record)
                        offsets.append(at)
                        n_tokens += len(ids) + 1
        with store.open_output_stream(f"{base}/{name}.index") as file:
            file.write(np.array(offsets, "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "path": [f"{folder}/{name}"], "file_no": pa.array([task.partitionId()], pa.int32()),
            "n_docs": [len(offsets) - 1], "n_tokens": [n_tokens]})

    return stored(ordered.mapInArrow(write, FILES_SCHEMA))


def read_records(files: DataFrame) -> DataFrame:
    """One row per record of the listed files, each file read by one task.

    ``start`` counts the ids of all records before it; ``ids`` are
    little-endian 32-bit integers.
    """
    # One row per file: the running total is over the list of files alone.
    before = F.sum("n_tokens").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.where("n_docs > 0").select("path", "file_no", F.coalesce(before, F.lit(0)).alias("before"))
    count = max(1, files.rdd.getNumPartitions())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                store, base = fs.FileSystem.from_uri(path)
                with store.open_input_stream(base, buffer_size=1 << 20) as file:
                    rows: list[tuple] = []
                    size = 0
                    while (data := read_frame(file)) is not None:
                        doc_id, ids = unpack_ids(data)
                        rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                        start += len(ids)
                        size += 4 * len(ids)
                        if size > 8_000_000:
                            yield _record_batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _record_batch(rows)

    return (listed.repartitionByRange(count, "file_no")
            .mapInArrow(read, "id bigint, start bigint, n_tokens bigint, ids binary"))


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, counts, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()),
         pa.array(ids, pa.binary())], names=["id", "start", "n_tokens", "ids"])


def read_record(path: str, position: int) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of record ``position``, found through the index."""
    store, base = fs.FileSystem.from_uri(path)
    with store.open_input_file(f"{base}.index") as index:
        index.seek(8 * position)
        offset = struct.unpack("<Q", index.read(8))[0]
    with store.open_input_file(base) as file:
        file.seek(offset)
        return unpack_ids(read_frame(file))
