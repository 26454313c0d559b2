"""Pack tokenized documents into training sequences of a fixed length, with bounded space.

Each partition keeps a fixed number of windows open. A document goes whole into the open window
that it fills best. Where it fits none and no more may be opened, the fullest window is topped up
with the document's beginning and emitted; the rest of the document opens a new window. What is
longer than a window fills whole windows first.

At the end every partition has a few windows left over. They are packed again by the same rule,
many partitions' leftovers in one task, until one task has the last of them. It pours them
together. The remainder is cut at powers of two, lengths that a batch need not pad, so no
sequence needs padding.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import id_and_text, map_batches, stored
from barlake.llm.token_files import MARK, Encoder, bounded, gather
from barlake.session import read_table, scalar

END_ID = 1
OPEN_WINDOWS = 32
MERGED = 64  # partitions whose leftovers one task merges: at most 64 * 32 windows
PIECES = ("part bigint, doc_id bigint, start bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, open boolean")
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder(Encoder):
    """Token ids for a tokenizer that drops white space: every word is encoded by itself."""

    between = f" {MARK} "

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(all ids with an end id after each text, number of ids per text)."""
        parts = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), " ")
        per_text = np.asarray(pc.list_value_length(parts)).astype(np.int64)
        words = pc.list_flatten(parts).dictionary_encode()
        # No token spans a letter or digit and the punctuation after it.
        parts = pc.split_pattern(
            pc.replace_substring_regex(words.dictionary, r"([\p{L}\p{N}])([.,;:!?\n])", r"\1 \2"), " ")
        pieces = pc.list_flatten(parts).dictionary_encode()
        slots = self._slots(pieces.dictionary.to_pylist())[np.asarray(pieces.indices)]
        ids, sizes = gather(self.ids, self.sizes, slots, np.asarray(pc.list_value_length(parts)).astype(np.int64))
        index = np.insert(np.asarray(words.indices).astype(np.int64), np.cumsum(per_text), len(sizes))
        ids = np.append(ids, np.array([END_ID], dtype=ids.dtype))
        return gather(ids, np.append(sizes, 1), index, per_text + 1)


class Piece(NamedTuple):
    """A stretch of one document's ids."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class Packer:
    """Open windows of one task. ``done`` gathers the emitted ones, each a list of pieces."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.rooms: list[tuple[int, int]] = []  # (room left, window), least room first
        self.windows: dict[int, list[Piece]] = {}
        self.opened = 0
        self.done: list[list[Piece]] = []

    def add(self, pieces: list[Piece]) -> None:
        """Place pieces that belong together, in one window where they fit."""
        total = sum(len(p.ids) for p in pieces)
        while total >= self.size:
            head, pieces = _cut(pieces, self.size)
            self.done.append(head)
            total -= self.size
        if not total:
            return
        at = bisect_left(self.rooms, (total, -1))
        if at == len(self.rooms) and len(self.rooms) == self.most:
            room, window = self.rooms.pop(0)
            head, pieces = _cut(pieces, room)
            self.done.append(self.windows.pop(window) + head)
            total -= room
            at = bisect_left(self.rooms, (total, -1))
        if at < len(self.rooms):
            room, window = self.rooms.pop(at)
        else:
            room, window = self.size, self.opened
            self.windows[window] = []
            self.opened += 1
        self.windows[window] += pieces
        if room == total:
            self.done.append(self.windows.pop(window))
        else:
            insort(self.rooms, (room - total, window))

    def pour(self) -> None:
        """Emit everything: fill windows one by one, then powers of two."""
        rest, self.windows, self.rooms, self.most = list(self.windows.values()), {}, [], 1
        for pieces in rest:
            self.add(pieces)
        for pieces in self.windows.values():
            while total := sum(len(p.ids) for p in pieces):
                head, pieces = _cut(pieces, 1 << total.bit_length() - 1)
                self.done.append(head)
        self.windows, self.rooms = {}, []


def _cut(pieces: list[Piece], length: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``length`` ids of the pieces, and the others."""
    head: list[Piece] = []
    for k, piece in enumerate(pieces):
        if len(piece.ids) > length:
            if length:
                head.append(piece._replace(ids=piece.ids[:length]))
            return head, [piece._replace(start=piece.start + length, ids=piece.ids[length:]), *pieces[k + 1:]]
        head.append(piece)
        length -= len(piece.ids)
    return head, []


def _rows(windows: list[list[Piece]], part: int, first: int, still_open: bool) -> pa.RecordBatch:
    """One row per piece; ``first`` is the id of the first window."""
    pieces, sequence, offset = [], [], []
    for k, window in enumerate(windows):
        at = 0
        for piece in window:
            pieces.append(piece)
            sequence.append(first + k)
            offset.append(at)
            at += len(piece.ids)
    n = len(pieces)
    return pa.RecordBatch.from_arrays([
        pa.array([part] * n, pa.int64()), pa.array([p.doc_id for p in pieces], pa.int64()),
        pa.array([p.start for p in pieces], pa.int64()),
        pa.array([p.ids.astype("<u4").tobytes() for p in pieces], pa.binary()),
        pa.array([p.doc_tokens for p in pieces], pa.int64()), pa.array(sequence, pa.int64()),
        pa.array(offset, pa.int64()), pa.array([still_open] * n, pa.bool_())],
        names=["part", "doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "open"])


def _packed(groups: Iterator[list[list[Piece]]], size: int, level: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Pack each item of the groups and give out what is finished after each group."""
    packer, part = Packer(size, OPEN_WINDOWS), TaskContext.get().partitionId()
    following = (level << 56) + (part << 32)  # sequence ids of different tasks never meet
    for items in groups:
        for pieces in items:
            packer.add(pieces)
        yield _rows(packer.done, part, following, False)
        following += len(packer.done)
        packer.done = []
    if last:
        packer.pour()
        yield _rows(packer.done, part, following, False)
    else:
        yield _rows(list(packer.windows.values()), part, following, True)


def _documents(tokenizer_file: str, size: int):
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[Piece]]]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
        for batch in batches:
            for rows in bounded(batch):
                ids, counts = _encoders[tokenizer_file].encode(rows.column(1))
                ends = np.cumsum(counts)
                yield [[Piece(doc_id, 0, ids[end - count: end].copy(), count)] for doc_id, end, count
                       in zip(rows.column(0).to_pylist(), ends.tolist(), counts.tolist())]

    return lambda batches: _packed(groups(batches), size, 0, False)


def _leftovers(size: int, level: int, last: bool):
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[Piece]]]:
        window, pieces = None, []
        for batch in batches:
            items = []
            for row in batch.to_pylist():
                if row["sequence_id"] != window and pieces:
                    items.append(pieces)
                    pieces = []
                window = row["sequence_id"]
                pieces.append(Piece(row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"]))
            yield items
        yield [pieces] if pieces else []

    return lambda batches: _packed(groups(batches), size, level, last)


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of ``size`` tokens, one row per piece of a document in them.

    Returns doc_id, start (the document's ids before the piece), length, ids (little-endian
    32-bit integers), doc_tokens, sequence_id and offset (the sequence's ids before the piece).
    Every document ends with an end id; a null or empty text is just that id. Repeated rows and
    rows without an id are packed like any other. No documents give no rows.
    """
    texts = id_and_text(documents, id_col, text_col)
    packed = stored(texts.transform(map_batches, _documents(tokenizer_file, size), PIECES), "packing")
    done, level = packed.where("not open"), 0
    parts = (scalar(packed.agg(F.max("part"))) or 0) + 1
    last = False
    while not last:
        level, parts = level + 1, -(-parts // MERGED)
        last = parts == 1
        rest = packed.where("open").repartition(parts, F.expr(f"part div {MERGED}")) \
            .sortWithinPartitions("sequence_id", "offset")
        packed = stored(rest.transform(map_batches, _leftovers(size, level, last), PIECES), "packing")
        done = done.unionByName(packed.where("not open"))
    return done.select("doc_id", "start", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("length"),
                       "ids", "doc_tokens", "sequence_id", "offset")


def corpus_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with its ids' checksum.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, folder, "documents"), file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
