"""Token-id files: flat unsigned integers with 64-bit document offsets, ready to memory-map.

``write_token_files`` deals the documents out by ranges of their ids, so the files, taken in
order, hold the corpus in ascending id order. Each task writes two files:

* ``<part>.ids``: all its documents' token ids one after another, as little-endian unsigned
  integers of 16 bits where the vocabulary fits, else 32;
* ``<part>.docs``: little-endian 64-bit pairs (document id, offset of its first token in the
  file), closed by a pair that holds the number of documents and the number of tokens.

The table returned lists the parts with their base: the number of ids in all parts before, a
prefix sum over one row per part. A document starts at base + offset in the whole corpus.

Encoding is exact but works on distinct pieces. A pre-tokenizer of the byte-level kind always
starts a new token at a space that a visible character follows, between a word and its
punctuation, and at a word after a line feed. A text can be cut there and equal pieces encoded
once. Texts with other white space after a space, or with a special token's own string, are
encoded whole.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from itertools import chain
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tables import id_and_text, map_batches, stored
from barlake.session import fresh_folder, read_table, shared_path

END_ID = 2
PARTS = "part int, documents bigint, ids bigint, width int, ids_path string, docs_path string"
REMEMBERED = 400_000  # pieces whose ids a worker keeps: about 80 MB
BATCH_BYTES = 4 << 20
MARK = "\x1f"  # stands where a text is cut
JOINED = 50  # pieces that are encoded as one text
# A space that no visible character follows, or the mark itself: such a text is not cut.
UNCUT = r" [^\x21-\x7E\p{L}\p{N}\p{P}\p{S}]|\x1F"

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Token ids of many texts at once, for a byte-level tokenizer file."""

    between: str | None = None  # a text of one token that parts pieces; by default a special token

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([UNCUT, *map(re.escape, special)])
        if self.between is None:
            self.between = special[0] if special else ""
        self.mark = self.tokenizer.encode(self.between, add_special_tokens=False).ids
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._forget()

    def _forget(self) -> None:
        self.kept: dict[str, int] = {}
        self.ids = np.empty(0, dtype=f"<u{self.width}")
        self.sizes = np.empty(0, dtype=np.int64)

    def _slots(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each piece are kept; new pieces are encoded first."""
        new = [p for p in pieces if p not in self.kept]
        if len(self.kept) + len(new) > REMEMBERED:
            # What earlier batches had as well is common and stays.
            common = [p for p in pieces if p in self.kept][: REMEMBERED // 2]
            slots = np.fromiter(map(self.kept.__getitem__, common), np.int64, len(common))
            if len(slots):
                self.ids, self.sizes = gather(self.ids, self.sizes, slots, np.ones(len(slots), dtype=np.int64))
                self.kept = dict(zip(common, range(len(common))))
            else:
                self._forget()
            new = [p for p in pieces if p not in self.kept]
        coded = [self._coded(new[k: k + 50 * JOINED]) for k in range(0, len(new), 50 * JOINED)]
        self.kept.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
        self.ids = np.concatenate((self.ids, *[ids for ids, _ in coded]))
        self.sizes = np.concatenate((self.sizes, *[sizes for _, sizes in coded]))
        return np.fromiter(map(self.kept.__getitem__, pieces), np.int64, len(pieces))

    def _coded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids per piece).

        A short text costs the tokenizer more than its few tokens do, so many pieces are joined to one
        text, each with the parting token after it. Pieces that have this token themselves are found by
        halves and encoded alone.
        """
        alone = len(pieces) == 1 or len(self.mark) != 1
        texts = pieces if alone else [self.between.join([*pieces[k: k + JOINED], ""])
                                      for k in range(0, len(pieces), JOINED)]
        found = [coded.ids for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.array(list(chain.from_iterable(found)), dtype=self.ids.dtype)
        if alone:
            return ids, np.array([len(own) for own in found], dtype=np.int64)
        parting = ids == self.mark[0]
        ends = np.flatnonzero(parting)
        if len(ends) == len(pieces):
            return ids[~parting], np.diff(ends, prepend=-1) - 1
        half = len(pieces) // 2
        (first, some), (second, others) = self._coded(pieces[:half]), self._coded(pieces[half:])
        return np.concatenate((first, second)), np.concatenate((some, others))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(all ids with an end id after each text, number of ids per text)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        uncut = pc.match_substring_regex(texts, self.uncut)
        words, per_text = split(pc.replace_substring(pc.if_else(uncut, "", texts), " ", MARK + " "))
        words = words.dictionary_encode()
        distinct = pc.replace_substring_regex(words.dictionary, r"([\p{L}\p{N}])([.,;:!?\n])", rf"\1{MARK}\2")
        distinct = pc.replace_substring_regex(distinct, r"([\p{L}\p{N}\p{P}\p{S}\x1F])\n([\p{L}\p{N}])", f"\\1\n{MARK}\\2")
        pieces, per_word = split(distinct)
        pieces = pieces.dictionary_encode()
        slot = self._slots(pieces.dictionary.to_pylist())[np.asarray(pieces.indices)]
        ids, sizes = gather(self.ids, self.sizes, slot, per_word)
        # Texts encoded whole, and the end id, follow as further words.
        whole = np.flatnonzero(np.asarray(uncut))
        extra = [self.tokenizer.encode(texts[int(k)].as_py(), add_special_tokens=False).ids for k in whole]
        extra.append([END_ID])
        index = np.asarray(words.indices).astype(np.int64)
        ends = np.cumsum(per_text)
        index[ends[whole] - 1] = len(sizes) + np.arange(len(whole))
        index = np.insert(index, ends, len(sizes) + len(whole))
        ids = np.concatenate([ids, *[np.array(e, dtype=ids.dtype) for e in extra]])
        sizes = np.concatenate((sizes, [len(e) for e in extra]))
        return gather(ids, sizes, index, per_text + 1)


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all parts between marks, number of parts per text)."""
    parts = pc.split_pattern(texts, MARK)
    return pc.list_flatten(parts), np.asarray(pc.list_value_length(parts)).astype(np.int64)


def gather(flat: np.ndarray, sizes: np.ndarray, index: np.ndarray, groups: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` (of the given sizes) that ``index`` names, and their total per group.

    ``groups`` has the number of runs of each group; every group has one at least.
    """
    run = sizes[index]
    end = np.cumsum(run)
    start = (np.cumsum(sizes) - sizes)[index] - (end - run)
    total = end[np.cumsum(groups) - 1]
    return flat[np.repeat(start, run) + np.arange(end[-1])], np.diff(total, prepend=0)


def encoder(file: str) -> Encoder:
    """The worker's encoder for ``file``; tasks of one worker share what it remembers."""
    if file not in _encoders:
        _encoders[file] = Encoder(file)
    return _encoders[file]


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or address and the path in it; a plain path is local."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def bounded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with a bounded amount of text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0)).astype(np.int64)
    run = np.cumsum(sizes) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _writer(folder: str, tokenizer_file: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = file_system(folder)
        part = TaskContext.get().partitionId()
        code = encoder(tokenizer_file)
        fs.create_dir(base, recursive=True)
        # Every attempt has its own file names, and only the attempt that counts reports them.
        name = f"{base}/{part:06d}-{uuid.uuid4().hex}"
        documents = ids = 0
        with fs.open_output_stream(f"{name}.ids") as flat, fs.open_output_stream(f"{name}.docs") as index:
            for batch in batches:
                for rows in bounded(batch):
                    values, counts = code.encode(rows.column(1))
                    at = ids + np.concatenate(([0], np.cumsum(counts)[:-1]))
                    flat.write(values.tobytes())
                    index.write(np.column_stack((np.asarray(rows.column(0)), at)).astype("<i8").tobytes())
                    documents += rows.num_rows
                    ids += len(values)
            index.write(np.array([documents, ids], dtype="<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{
            "part": part, "documents": documents, "ids": ids, "width": code.width,
            "ids_path": f"{name}.ids", "docs_path": f"{name}.docs"}], schema=pa.schema([
                ("part", pa.int32()), ("documents", pa.int64()), ("ids", pa.int64()),
                ("width", pa.int32()), ("ids_path", pa.string()), ("docs_path", pa.string())]))
    return write


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the documents as token-id files below ``folder``; one row per part, with its base.

    A null or empty text is just the end id. Where a text has the string of one of the
    tokenizer's special tokens, it gets that token's id. Rows that share an id are written each, in the
    order of their texts. Rows without an id are left out: a file has no place for them.
    """
    ordered = id_and_text(documents, id_col, text_col).where("_id is not null").repartitionByRange(
        "_id").sortWithinPartitions("_id", "_text")
    parts = stored(ordered.transform(map_batches, _writer(folder, tokenizer_file), PARTS), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.where("documents > 0").withColumn(
        "base", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _reader(folder: str):
    def mapped(fs, path, dtype):
        if isinstance(fs, pafs.LocalFileSystem):
            return np.memmap(path, dtype=dtype, mode="r")
        with fs.open_input_file(path) as file:
            return np.frombuffer(file.read_buffer(), dtype=dtype)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = file_system(folder)
        for batch in batches:
            for part in batch.to_pylist():
                ids = mapped(fs, part["ids_path"], f"<u{part['width']}")
                docs = mapped(fs, part["docs_path"], "<i8").reshape(-1, 2)
                for low in range(0, len(docs) - 1, 4096):
                    rows = docs[low: min(low + 4097, len(docs))]
                    ends = rows[:, 1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[:-1, 0]), pa.array(part["base"] + ends[:-1]),
                         pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return read


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """What the files hold, per document: doc_id, start, n_tokens, ids_crc32.

    ``start`` is the number of ids of all documents before it, ``ids_crc32`` the checksum of its
    ids as 32-bit integers. Every part is memory-mapped by the task that gets its row.
    """
    return parts.repartition(max(1, parts.count())).transform(map_batches,
        _reader(folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encoded(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``documents`` as token files in a fresh shared folder and list what they hold.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = shared_path(documents.sparkSession, fresh_folder(documents.sparkSession, "token-files"))
    return read_token_files(write_token_files(documents, folder, file), folder)


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids, read back from the files."""
    return encoded(read_table(spark, folder, "documents"))
