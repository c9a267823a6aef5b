"""Write documents as binary files of token ids and read them back.

The files hold the ids of all documents one after another, in the order of
the documents' ids, packed into 64-bit words (:mod:`.simple8b`).  A file is::

    words of block 0, of block 1, ...   BLOCK ids in each block, fewer in the last
    where each block begins             in words; one more for the end
    document ids, their nulls, lengths  one entry per document
    numbers of blocks, documents, ids   then MAGIC

All numbers are little-endian.  A block can be decoded alone, so any range of
ids is read without the rest of the file.  ``index.json`` lists the files in
order and is written last: a folder without it holds no finished output, and
files that lost or repeated tasks left behind are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from .byte_bpe import text_encoder
from .shared import qualified
from .simple8b import pack, unpack

BLOCK = 1 << 16
#: Ids that a reader decodes at a time, unless one document has more.
READ_IDS = 1 << 20
INDEX = "index.json"
MAGIC = b"IDS8B\0\0\1"
SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass
class WrittenFile(WriterCommitMessage):
    """What a task wrote; ``name`` is None for a task without documents."""

    part: int
    name: str | None
    ids: int


@dataclass
class StoredFile(InputPartition):
    """One file to read and the number of ids in the files before it."""

    name: str | None
    first: int


class TokenFileWriter(DataSourceArrowWriter):
    """Encodes each task's documents and writes them as one file."""

    def __init__(self, options: dict[str, str]):
        self._path, self._tokenizer, self._end = options["path"], options["tokenizer"], int(options["endId"])
        system, root = fs.FileSystem.from_uri(self._path)
        if system.get_file_info(f"{root}/{INDEX}").type != fs.FileType.NotFound:
            raise ValueError(f"{self._path} already holds token ids")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        encode, part = text_encoder(self._tokenizer), TaskContext.get().partitionId()
        end = np.array([self._end], np.uint32)
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        starts = [0]
        waiting: list[np.ndarray] = []
        n_waiting = 0
        name = out = None
        system, root = fs.FileSystem.from_uri(self._path)

        def flush(last: bool) -> None:
            nonlocal waiting, n_waiting
            ids = np.concatenate(waiting)
            whole = len(ids) if last else len(ids) - len(ids) % BLOCK
            for at in range(0, whole, BLOCK):
                words = pack(ids[at : min(at + BLOCK, whole)])
                out.write(words.astype("<u8").tobytes())
                starts.append(starts[-1] + len(words))
            waiting = [ids[whole:].copy()]
            n_waiting = len(ids) - whole

        for batch in iterator:
            own, texts = batch.column("doc_id"), batch.column("text")
            for at in range(batch.num_rows):
                if out is None:
                    system.create_dir(root, recursive=True)
                    name = f"ids-{part:05d}-{uuid.uuid4().hex[:12]}.s8b"
                    out = system.open_output_stream(f"{root}/{name}")
                ids = encode(texts[at].as_py() or "")
                waiting += [ids, end]
                doc_ids.append(own[at].as_py())
                lengths.append(len(ids) + 1)
                n_waiting += len(ids) + 1
                if n_waiting >= 4 * BLOCK:
                    flush(last=False)
        if out is None:
            return WrittenFile(part, None, 0)
        flush(last=True)
        total = sum(lengths)
        for values in (starts, [d or 0 for d in doc_ids], [d is None for d in doc_ids], lengths, [len(starts) - 1, len(lengths), total]):
            out.write(np.array(values, "<i8").tobytes())
        out.write(MAGIC)
        out.close()
        return WrittenFile(part, name, total)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        """List the files in the order of their documents."""
        system, root = fs.FileSystem.from_uri(self._path)
        system.create_dir(root, recursive=True)
        files = [{"name": m.name, "ids": m.ids} for m in sorted(filter(None, messages), key=lambda m: m.part) if m.name]
        with system.open_output_stream(f"{root}/{INDEX}") as out:
            out.write(json.dumps({"files": files}).encode())


class TokenFileReader(DataSourceReader):
    """One task per file; documents come back in order."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]

    def partitions(self) -> list[StoredFile]:
        system, root = fs.FileSystem.from_uri(self._path)
        with system.open_input_stream(f"{root}/{INDEX}") as index:
            files = json.loads(index.read())["files"]
        parts, first = [], 0
        for file in files:
            parts.append(StoredFile(file["name"], first))
            first += file["ids"]
        return parts or [StoredFile(None, 0)]

    def read(self, partition: StoredFile) -> Iterator[pa.RecordBatch]:
        if partition.name is None:
            return
        system, root = fs.FileSystem.from_uri(self._path)
        with system.open_input_file(f"{root}/{partition.name}") as file:
            tail = file.size() - len(MAGIC) - 24
            blocks, documents, total = np.frombuffer(file.read_at(24, tail), "<i8").tolist()
            if file.read_at(len(MAGIC), tail + 24) != MAGIC:
                raise ValueError(f"{partition.name} is not a file of token ids")
            footer = np.frombuffer(file.read_at(8 * (blocks + 1 + 3 * documents), tail - 8 * (blocks + 1 + 3 * documents)), "<i8")
            starts, (doc_ids, nulls, lengths) = footer[: blocks + 1], footer[blocks + 1 :].reshape(3, documents)
            ends = np.cumsum(lengths)
            row = 0
            while row < documents:
                first = int(ends[row] - lengths[row])
                stop = max(row + 1, int(np.searchsorted(ends, first + READ_IDS, "right")))
                ids = self._ids(file, starts, total, first, int(ends[stop - 1]))
                places = np.append(0, ends[row:stop] - first) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids[row:stop], mask=nulls[row:stop] != 0),
                        pa.array(ends[row:stop] - lengths[row:stop] + partition.first),
                        pa.array(lengths[row:stop]),
                        pa.Array.from_buffers(pa.binary(), stop - row, [None, pa.py_buffer(places.astype("<i4")), pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                row = stop

    @staticmethod
    def _ids(file: pa.NativeFile, starts: np.ndarray, total: int, first: int, stop: int) -> np.ndarray:
        """Ids from ``first`` to before ``stop``, from the blocks that hold them."""
        found = []
        for block in range(first // BLOCK, -(-stop // BLOCK)):
            a, b = int(starts[block]), int(starts[block + 1])
            words = np.frombuffer(file.read_at(8 * (b - a), 8 * a), "<u8")
            found.append(unpack(words, min(BLOCK, total - block * BLOCK)).astype("<u4"))
        skipped = first - first % BLOCK
        return np.concatenate(found)[first - skipped : stop - skipped]


class TokenFiles(DataSource):
    """The format ``token_ids``."""

    @classmethod
    def name(cls) -> str:
        return "token_ids"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> TokenFileReader:
        return TokenFileReader(self.options)

    def writer(self, schema, overwrite: bool) -> TokenFileWriter:
        return TokenFileWriter(self.options)


def write_token_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` and write the ids to a new folder in ascending ``doc_id`` order.

    Each document is its text's ids, then ``end_id``; a null or empty text is
    ``end_id`` alone.  Rows without a ``doc_id`` come first, and rows that
    share one are all written, in an order that depends on their texts only.
    Other columns are ignored.  ``tokenizer_path`` is a byte-level vocabulary
    file, readable on every machine.
    """
    spark = docs.sparkSession
    spark.dataSource.register(TokenFiles)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc(), F.col("text").asc()]
    ranged = docs.select("doc_id", "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    out = ranged.write.format("token_ids").option("tokenizer", tokenizer_path).option("endId", end_id)
    out.mode("append").save(qualified(spark, path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a folder of token ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    unsigned little-endian 32-bit numbers.
    """
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_ids").load(qualified(spark, path))
