"""Remove passages that already appeared earlier in the corpus, by level-wise doubling.

A window is ``window`` consecutive words of one document. A word goes when some window over it
has the same words as a window that starts earlier: in a document with a smaller id, or earlier
in the same document.

Looking up every window of every document would move the corpus many times over. Instead,
short stretches are looked up first, and only what repeats is looked at again at twice the length:

* A level of length L takes from each window the least hash of its L-word stretches. Equal
  windows have equal stretches, so they pick the same one, and neighbouring windows mostly pick
  the same one too: about one value for every few words is looked up.
* A window stays a candidate only while its stretch is found in another document as well.
* At the full length the candidates' own hashes are looked up, which settles them.

Repeats inside one document need no lookup and are found where the document is.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tables import id_and_text, map_batches
from barlake.llm.words import find_words, mix, text_slices
from barlake.session import read_table


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling the reach."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def _document_grams(words, length: int):
    """Per row, the hashes of all its runs of ``length`` words."""
    at, grams = words.grams(length)
    first = np.searchsorted(at, words.first)
    return [grams[a:b] for a, b in zip(first[:-1], first[1:])]


LOOKUPS = "part bigint, _id bigint, place int, known boolean"


def _lookups(length: int, window: int, before: int):
    """What one level looks up: per document and distinct stretch, the first window that has it.

    At a later level only windows count whose stretch of ``before`` words was found elsewhere;
    column 2 has the places that the earlier level found. Documents of one batch are compared
    right here: where a stretch is in several of them, only the smallest id's row goes by the
    stretch's hash. The others are ``known`` to repeat and go anywhere, so a passage that is in
    a third of all documents does not meet in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, owners = [], [], []
            for low, high, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                grams = _document_grams(words, length)
                earlier = _document_grams(words, before) if before else None
                for k in range(high - low):
                    if words.first[k + 1] - words.first[k] < window or not batch.column(0)[low + k].is_valid:
                        continue
                    value = _least_of(grams[k], window - length + 1)
                    if before:
                        found = batch.column(2)[low + k]
                        if not found.is_valid:
                            continue
                        was = _least_of(earlier[k], window - before + 1)
                        still = np.flatnonzero(np.isin(was, was[np.asarray(found.values)]))
                        value, at = np.unique(value[still], return_index=True)
                        at = still[at]
                    else:
                        value, at = np.unique(value, return_index=True)
                    keys.append(value)
                    places.append(at)
                    owners.append(np.full(len(value), low + k))
            if not keys:
                continue
            key, place = np.concatenate(keys), np.concatenate(places)
            ids = np.asarray(batch.column(0).fill_null(0))[np.concatenate(owners)]
            order = np.lexsort((ids, key))
            key, place, ids = key[order], place[order], ids[order]
            starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            sizes = np.diff(np.append(starts, len(key)))
            settled = ids > np.repeat(ids[starts], sizes)
            several = np.repeat(ids[starts + sizes - 1] > ids[starts], sizes)
            part = np.where(settled, mix(key ^ mix(ids.view(np.uint64))), key).view(np.int64)
            known = several if length < window else settled
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(ids), pa.array(place.astype(np.int32)), pa.array(known)],
                names=["part", "_id", "place", "known"])
    return run


def _cleaner(window: int):
    """Drop the words under windows found earlier; column 2 has the places found elsewhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(2)
            totals, removed, kept = [], [], []
            for low, high, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                grams = _document_grams(words, window)
                text = data.tobytes()
                for k in range(high - low):
                    a, b = offsets[k], offsets[k + 1]
                    own = text[a:b].split()
                    covered = np.zeros(len(own) + 1, dtype=np.int64)
                    if len(own) >= window:
                        _, first = np.unique(grams[k], return_index=True)
                        again = np.ones(len(grams[k]), dtype=bool)
                        again[first] = False
                        if places[low + k].is_valid:
                            again[np.asarray(places[low + k].values)] = True
                        at = np.flatnonzero(again)
                        np.add.at(covered, at, 1)
                        np.add.at(covered, at + window, -1)
                    gone = np.cumsum(covered)[:-1] > 0
                    totals.append(len(own))
                    removed.append(int(gone.sum()))
                    if removed[-1]:
                        own = [own[i] for i in np.flatnonzero(~gone)]
                    kept.append(b" ".join(own).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeats(documents: DataFrame, window: int = 20, start: int | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, text (the kept words, one space between).

    ``start`` is the length looked up first (half the window if not given); each level doubles
    it until the window is reached. Null and empty texts have no words and an empty text. Of rows
    that share an id, none counts as the earlier one. Rows with a null id lose only what repeats inside themselves.
    """
    texts = id_and_text(documents, id_col, text_col)
    same = Window.partitionBy("part")
    current, before, length = texts, 0, min(window, start or max(1, window // 2))
    while True:
        rows = current.transform(map_batches, _lookups(length, window, before), LOOKUPS).withColumn(
            "first", F.min("_id").over(same))
        if length < window:
            rows = rows.withColumn("last", F.max("_id").over(same)).where("known or first < last")
        else:
            rows = rows.where("known or first < _id")
        found = rows.groupBy("_id").agg(F.collect_list("place").alias("places"))
        # Both joins deal the texts out in the same way, so Spark shuffles them once.
        current = texts.join(found.hint("merge"), "_id", "left")
        if length == window:
            return current.transform(map_batches,
                _cleaner(window), "doc_id bigint, n_words bigint, n_removed bigint, text string")
        before, length = length, min(window, 2 * length)


def corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated 20-word windows, as a digest."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
