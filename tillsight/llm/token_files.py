"""Token ids of a corpus in binary files: one array of ids each, with Elias-Fano document boundaries.

A file holds the ids of its documents one after another (16 bits each if the vocabulary allows, else 32), the
document ids, and where each document ends. These ends rise, so they are stored in near-minimal space: the low
bits of every end packed, the high bits as a bit vector with one set bit per document, and the place of every
256th set bit. ``TokenFile.end`` finds any document's end from these without unpacking the others.

Layout, little-endian: ids | document ids (int64) and a null flag byte each | low bits | high bits | places of
set bits (int64) | 64-byte tail: magic, bytes per id, low bits per end, documents, tokens, lengths of the parts.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tillsight.llm import text_arrays
from tillsight.llm.bpe import WordEncoder, word_encoder
from tillsight.llm.storage import saved

MAGIC = b"TOKEFID1"
TAIL = "<8s7q"
SAMPLE = 256
#: Ids are read back in pieces of about this many.
READ_IDS = 1 << 20


class LibraryEncoder(WordEncoder):
    """Has the tokenizers library encode each new word; a word's ids don't depend on its neighbours.

    New words are encoded as one text, which takes about half the time, and its ids are cut where a word's last token is.
    """

    decodes = False

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.normalizer = normalizers.Sequence([])  # the words are normalised already
        self.ends_word = np.zeros(max(self.pieces) + 1, dtype=bool)
        self.ends_word[[number for piece, number in self.vocabulary.items() if piece.endswith(self.suffix)]] = True

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self.library.encode_batch_fast(words, add_special_tokens=False)]

    def packed_words(self, words: list[str]) -> list[bytes]:
        (found,) = self.library.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<i4")
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
        if len(ends) != len(words):  # the library sees other words in some of them
            return super().packed_words(words)
        packed = ids.tobytes()
        return [packed[first:last] for first, last in zip([0, *ends], ends)]


def pack_ends(ends: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    """Rising ends as (low bits per end, low bits, high bits, place of every 256th set bit)."""
    width = max(0, int(ends[-1] // len(ends)).bit_length() - 1) if len(ends) else 0
    low = (ends[:, None] >> np.arange(width) & 1).astype(np.uint8)
    places = (ends >> width) + np.arange(len(ends))
    high = np.zeros(int(places[-1]) + 1 if len(ends) else 0, dtype=np.uint8)
    high[places] = 1
    return width, np.packbits(low, bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(), places[::SAMPLE].astype("<i8").tobytes()


class TokenFile:
    """Reads documents of one token file."""

    def __init__(self, path: str):
        system, name = filesystem(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        magic, self.id_bytes, self.width, self.documents, self.tokens, low, high, places = struct.unpack(TAIL, self._at(size - struct.calcsize(TAIL), struct.calcsize(TAIL)))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        at = self.tokens * self.id_bytes
        self.document_ids = np.frombuffer(self._at(at, 8 * self.documents), dtype="<i8")
        self.id_missing = np.frombuffer(self._at(at := at + 8 * self.documents, self.documents), dtype=bool)
        self.low = np.frombuffer(self._at(at := at + self.documents, low), dtype=np.uint8)
        self.high = np.frombuffer(self._at(at := at + low, high), dtype=np.uint8)
        self.places = np.frombuffer(self._at(at + high, places), dtype="<i8")

    def _at(self, position: int, length: int) -> bytes:
        return self.file.read_at(length, position)

    def end(self, k: int) -> int:
        """Where document k ends: the number of ids of the documents up to it."""
        return int(self.ends(k, k + 1)[0])

    def ends(self, first: int, last: int) -> np.ndarray:
        """Ends of the documents from ``first`` to before ``last``, from the nearest stored places on."""
        start = int(self.places[first // SAMPLE])
        after = (last - 1) // SAMPLE + 1
        stop = int(self.places[after]) if after < len(self.places) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start >> 3 : (stop + 8) >> 3], bitorder="little")
        bits[: start & 7] = 0
        ordinals = np.arange(first, last)
        high = np.flatnonzero(bits)[ordinals - first // SAMPLE * SAMPLE] + (start >> 3 << 3) - ordinals
        at = first * self.width
        low = np.unpackbits(self.low[at >> 3 : (last * self.width + 7) >> 3], bitorder="little")[at & 7 :]
        low = low[: (last - first) * self.width].reshape(last - first, self.width).astype(np.int64)
        return (high << self.width) + (low << np.arange(self.width)).sum(axis=1)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids at the places from ``first`` to before ``last``."""
        data = self._at(first * self.id_bytes, (last - first) * self.id_bytes)
        return np.frombuffer(data, dtype=f"<u{self.id_bytes}")


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if path.startswith("s3a://"):  # Spark's name for what Arrow calls s3
        path = "s3://" + path.removeprefix("s3a://")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text and write the ids, in ascending order of the document ids, to files in a folder.

    ``folder`` is one that all executors reach. ``end_id`` follows each document. Null, empty and blank texts have
    that id only; documents without an id come first, and equal ids are ordered by their texts. Returns the list
    of files: ``part`` (their order), ``file``, ``documents`` and ``tokens``. A task that is run again writes a new
    file, and the list names only the files of tasks that succeeded.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value, LibraryEncoder)
        id_bytes = 2 if max(*encoder.pieces, end_id) < 1 << 16 else 4
        last_id = np.array([end_id], dtype="<i4")
        path = f"{folder}/tokens-{uuid.uuid4().hex}.bin"
        out, keys, missing, lengths = None, [], [], []
        for batch in batches:
            _, bounds = text_arrays.string_buffers(batch.column(1))
            for first, last in text_arrays.slices(bounds):
                if out is None:
                    system, name = filesystem(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(name)
                ids = [part for found, _ in encoder.encode(batch.column(1).slice(first, last - first).to_pylist()) for part in (found, last_id)]
                lengths.append(np.array([len(part) for part in ids[::2]], dtype=np.int64) + 1)
                out.write(np.concatenate(ids).astype(f"<u{id_bytes}").tobytes())
            keys.append(batch.column(0).fill_null(0).to_numpy().astype("<i8"))
            missing.append(batch.column(0).is_null().to_numpy(zero_copy_only=False))
        if out is None:
            return
        ends = np.cumsum(np.concatenate(lengths))
        width, low, high, places = pack_ends(ends)
        for part in (np.concatenate(keys).tobytes(), np.concatenate(missing).tobytes(), low, high, places):
            out.write(part)
        out.write(struct.pack(TAIL, MAGIC, id_bytes, width, len(ends), int(ends[-1]), len(low), len(high), len(places)))
        out.close()
        yield pa.RecordBatch.from_pylist(
            [{"part": TaskContext.get().partitionId(), "file": path, "documents": len(ends), "tokens": int(ends[-1])}],
            schema=pa.schema([("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]),
        )

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return saved(ordered.mapInArrow(write, "part int, file string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of listed token files: ``doc_id``, ``start`` (ids of all documents before it) and ``tokens``.

    ``tokens`` has the document's ids as little-endian unsigned 32-bit integers. No files give no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            source = TokenFile(row["file"])
            for first in range(0, source.documents, 1024):
                last = min(first + 1024, source.documents)
                ends = source.ends(first, last)
                starts = np.append(source.end(first - 1) if first else 0, ends[:-1])
                k = 0
                while k < len(ends):
                    upto = max(k + 1, int(np.searchsorted(ends, starts[k] + READ_IDS, "right")))
                    ids = source.ids(int(starts[k]), int(ends[upto - 1])).astype("<u4")
                    pieces = [ids[a:b].tobytes() for a, b in zip(starts[k:upto] - starts[k], ends[k:upto] - starts[k])]
                    here = slice(first + k, first + upto)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(source.document_ids[here], pa.int64(), mask=source.id_missing[here]),
                            pa.array(starts[k:upto] + row["before"], pa.int64()),
                            pa.array(pieces, pa.binary()),
                        ],
                        names=["doc_id", "start", "tokens"],
                    )
                    k = upto

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("part", "file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count()), "part").mapInArrow(read, "doc_id long, start long, tokens binary")
