"""Find benchmark items in training documents, also edited or paraphrased ones.

Seeds are short runs of words of the items that are rare in the documents. Wherever a document
holds one, it is aligned with the item by the Smith-Waterman method, word by word, around that
place. The score is the share of the best possible one, so a copy scores 1 and every changed,
added or missing word costs a little. All seeds are counted over all documents first. A seed found
many times as often as the item's others is a common phrase and starts no alignment. How
often the item itself was copied doesn't matter, as copies bring all of its seeds along.
Places with too few of the item's words to reach the least score are passed over unaligned.

Items are looked for in blocks of a bounded volume, each sent to the tasks that read the
documents; documents are never shuffled. Case, punctuation and tokens without letters or digits
don't matter.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import map_batches
from barlake.llm.words import GRAM_BASE, LETTER_BYTES, find_words, range_hashes, text_slices
from barlake.session import read_table

SEED_WORDS = 3
COMMON = 16  # a seed this many times as frequent as the item's middle one is a common phrase
BLOCK_CHARS = 16 << 20  # text of the items that go to the tasks at once
MATCH, MISS, GAP = 2, -1, -1


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the words with a letter or digit, index of each text's first one)."""
    words = find_words(data, offsets, LETTER_BYTES)
    real = words.hashes != 0
    before = np.concatenate(([0], np.cumsum(real)))
    return words.hashes[real], before[words.first]


class Items:
    """Benchmark items as word hashes, with their seeds sorted for lookup."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.words, keys, owner, place = ids, [], [], [], []
        for _, _, data, offsets in text_slices(pc.utf8_lower(pa.array(texts, pa.string()))):
            hashes, first = plain_words(data, offsets)
            for a, b in zip(first[:-1], first[1:]):
                own = hashes[a:b]
                n = min(SEED_WORDS, len(own))
                at = np.arange(len(own) - n + 1 if n else 0)
                keys.append(range_hashes(own, at, at + n, GRAM_BASE) if n == SEED_WORDS else np.empty(0, np.uint64))
                place.append(at[: len(keys[-1])])
                owner.append(np.full(len(keys[-1]), len(self.words)))
                self.words.append(own)
        key = np.concatenate([np.empty(0, np.uint64), *keys])
        order = np.argsort(key, kind="stable")
        self.key = key[order]
        self.owner = np.concatenate([np.empty(0, np.int64), *owner])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *place])[order]


    def without_common(self, counts: np.ndarray) -> None:
        """Drop seeds that occur nowhere and common phrases, given how often each seed occurs."""
        found = np.flatnonzero(counts)
        order = found[np.lexsort((counts[found], self.owner[found]))]
        item, first, size = np.unique(self.owner[order], return_index=True, return_counts=True)
        middle = np.ones(len(self.words))
        middle[item] = counts[order[first + (size - 1) // 2]]
        kept = (counts > 0) & (counts <= COMMON * middle[self.owner])
        self.key, self.owner, self.place = self.key[kept], self.owner[kept], self.place[kept]


def _grams(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of the runs of seed length inside one text."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(row) < SEED_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(row[: len(row) - SEED_WORDS + 1] == row[SEED_WORDS - 1:])
    return at, range_hashes(hashes, at, at + SEED_WORDS, GRAM_BASE)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """(best local alignment score as a share of a copy's, index after its last text word)."""
    slope = np.arange(len(text) + 1) * -GAP
    row = np.zeros(len(text) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISS))
        row = np.maximum.accumulate(new + slope) - slope  # gaps in the item, any length at once
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * max(1, len(item))), end


MATCHES = "doc_id bigint, item int, score double, end_word bigint"


def _aligner(items: Items, least_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for low, _, data, offsets in text_slices(pc.utf8_lower(batch.column(1))):
                hashes, first = plain_words(data, offsets)
                at, grams = _grams(hashes, first)
                a = np.searchsorted(items.key, grams, side="left")
                run = np.searchsorted(items.key, grams, side="right") - a
                hit = np.flatnonzero(run)
                run, a = run[hit], a[hit]
                seed = np.repeat(a - (np.cumsum(run) - run), run) + np.arange(run.sum())
                place = np.repeat(at[hit], run)
                row = np.searchsorted(first, place, side="right") - 1
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for k, item, begin in _regions(items, row, seed, place):
                    size = len(items.words[item])
                    start = max(int(first[k]), begin - size // 2)
                    stop = min(int(first[k + 1]), begin + 2 * size + size // 2)
                    if np.isin(items.words[item], hashes[start:stop]).sum() / size < least_score:
                        continue  # the score is never above the share of words that occur here
                    score, end = align(items.words[item], hashes[start:stop])
                    if score > best.get((k, item), (0.0, 0))[0]:
                        best[k, item] = score, start + end - int(first[k])
                out += [(low + k, item, *found) for (k, item), found in best.items() if found[0] >= least_score]
            rows, which, scores, ends = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(which, pa.int32()),
                 pa.array(scores, pa.float64()), pa.array(ends, pa.int64())],
                names=["doc_id", "item", "score", "end_word"])
    return run


def _regions(items: Items, row: np.ndarray, seed: np.ndarray, place: np.ndarray
             ) -> Iterator[tuple[int, int, int]]:
    """(text, item, first word) of the places where seeds of an item occur.

    Seeds share a place when the item would begin within one item length of the same word.
    """
    if not len(row):
        return
    item = items.owner[seed]
    begin = place - items.place[seed]
    size = np.array([len(w) for w in items.words])
    order = np.lexsort((begin, item, row))
    row, item, begin = row[order], item[order], begin[order]
    near = (row[1:] == row[:-1]) & (item[1:] == item[:-1]) & (begin[1:] - begin[:-1] <= size[item[1:]] // 2)
    starts = np.flatnonzero(np.concatenate(([True], ~near)))
    for a, b in zip(starts, [*starts[1:], len(row)]):
        while a < b:  # a long run of copies is taken one item length at a time
            yield int(row[a]), int(item[a]), int(begin[a])
            a += int(np.searchsorted(begin[a:b], begin[a] + size[item[a]], side="right"))


def _seed_counter(keys: np.ndarray):
    """How often each of the ascending ``keys`` occurs in the texts of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(pc.utf8_lower(batch.column(0))):
                _, grams = _grams(*plain_words(data, offsets))
                at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
                total += np.bincount(at[keys[at] == grams], minlength=len(keys))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["seed", "n"])
    return run


def _blocks(texts: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str) -> Iterator[Items]:
    """The items in blocks of a bounded volume, with the seeds that are rare in ``texts``."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text")) \
        .where("text is not null").distinct()
    volume = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-volume // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        known = Items([r["item_id"] for r in rows], [r["text"] for r in rows])
        if not len(known.key):
            continue
        keys, place = np.unique(known.key, return_inverse=True)
        counted = texts.transform(map_batches, _seed_counter(keys), "seed bigint, n bigint") \
            .groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(keys), dtype=np.int64)
        counts[counted.column("seed").to_numpy()] = counted.column("n").to_numpy()
        known.without_common(counts[place])
        if len(known.key):
            yield known


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.5,
                      id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, score, end_word.

    ``end_word`` counts the words up to the end of the best place. Items and texts that are
    null or have fewer than three words match nothing; repeated rows match each. An empty
    table on either side gives an empty result.
    """
    spark, id_type = documents.sparkSession, benchmark.schema[item_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = spark.createDataFrame([], f"doc_id bigint, item_id {id_type}, score double, end_word bigint")
    for known in _blocks(texts.select("text"), benchmark, item_col, item_text_col):
        names = spark.createDataFrame(list(enumerate(known.ids)), f"item int, item_id {id_type}")
        part = texts.transform(map_batches, _aligner(known, least_score), MATCHES).join(F.broadcast(names), "item")
        found = found.unionByName(part.drop("item"))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents in which no benchmark item is found, unchanged and where they are.

    Each task aligns the rows it reads and lets the clean ones pass, so no text is shuffled.
    """
    text = documents.columns.index("text")
    for known in _blocks(documents.select("text"), benchmark, "item_id", "text"):
        find = _aligner(known, least_score)

        def keep(batches: Iterator[pa.RecordBatch], find=find) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                numbered = pa.RecordBatch.from_arrays(
                    [pa.array(range(batch.num_rows), pa.int64()), batch.column(text)], names=["row", "text"])
                for found in find([numbered]):
                    clean[np.asarray(found.column("doc_id"))] = False
                yield batch.filter(pa.array(clean))

        documents = documents.transform(map_batches, keep, documents.schema)
    return documents


def corpus_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its alignment score."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
