"""Quality rules for documents: base figures, and how far a text is from its language.

Clean prose in one language uses its characters and its most common words at steady rates. The
rule compares two histograms of a document with references counted over all documents of each
language: character classes (lower-case letters, capitals, digits, sentence marks, other
symbols ...) and the words that are most common in the languages of the corpus. The distance is the
Jensen-Shannon divergence in bits, 0 for equal and 1 for disjoint histograms, to the nearest
language. Short texts have noisy histograms, so each comparison has a minimum length below which it
passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tables import map_batches, stored
from barlake.llm.words import (BYTES, IS_WORD, LETTER_BYTES, WORD_BASE, Words, find_words,
                               range_hashes, text_slices)
from barlake.session import read_table

COMMON_WORDS = 25  # most frequent words of each language that have a histogram cell of their own

SYMBOLS = b"#*$%&|<>"

# Character classes by first byte: 0 none (white space and continuation bytes), then lower case,
# capitals, digits, sentence marks, other ASCII, and everything beyond ASCII.
CLASSES = 6
CLASS = np.full(256, 6, dtype=np.int64)
CLASS[:128] = 5
CLASS[97:123], CLASS[65:91], CLASS[48:58] = 1, 2, 3
CLASS[list(b".,;:'\"()-?")] = 4
CLASS[128:192] = 0
CLASS[~IS_WORD] = 0

LEAST_CHARS = 200  # characters a text needs for its character classes to count
LEAST_WORDS = 50  # words it needs for its common words to count
MOST_CHAR_DISTANCE = 0.08
MOST_WORD_DISTANCE = 0.13


@dataclass
class References:
    """Histograms of whole languages as shares, a row each, and the sorted hashes of the common words."""

    common: np.ndarray
    chars: np.ndarray
    words: np.ndarray


def _per_row(row: np.ndarray, cell: np.ndarray, rows: int, cells: int) -> np.ndarray:
    return np.bincount(row * cells + cell, minlength=rows * cells).reshape(rows, cells)


def char_histogram(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Characters of each class per text."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return _per_row(owner, CLASS[data], len(offsets) - 1, CLASSES + 1)[:, 1:]


def word_histogram(words: Words, common: np.ndarray) -> np.ndarray:
    """Occurrences of each common word per text; the last cell has all other words.

    ``words`` has to be hashed by letters only, so case and punctuation after a word don't matter.
    """
    cells = len(common) + 1
    at = np.searchsorted(common, words.hashes)
    known = np.append(common, 0)[at] == words.hashes
    return _per_row(words.row, np.where(known & (at < len(common)), at, len(common)), len(words.counts()), cells)


def _divergence(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence in bits of each row of counts to the nearest reference."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    best = np.full(len(p), np.inf)
    for q in references:
        middle = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
            right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
        best = np.minimum(best, (left + right) / 2)
    return best


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Characters by class and words by hash, summed over the documents of each language in a slice."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        code = np.asarray(langs.indices.fill_null(-1))
        for low, high, data, offsets in text_slices(batch.column(1)):
            chars = char_histogram(data, offsets)
            words = find_words(data, offsets, LETTER_BYTES)
            owner = code[low:high]
            for lang in np.unique(owner[owner >= 0]):
                keys, counts = np.unique(words.hashes[owner[words.row] == lang], return_counts=True)
                n = CLASSES + len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs.dictionary[int(lang)].as_py()] * n, pa.string()),
                     pa.array(np.arange(n) >= CLASSES),
                     pa.array(np.concatenate((np.arange(CLASSES), keys.view(np.int64)))),
                     pa.array(np.concatenate((chars[owner == lang].sum(axis=0), counts)))],
                    names=["lang", "is_word", "key", "n"])


def language_references(documents: DataFrame, common_words: int = COMMON_WORDS, lang_col: str = "lang",
                        text_col: str = "text") -> References:
    """Reference histograms of every language, counted over all its documents.

    The common words are the ``common_words`` most frequent ones of each language (ties: smaller
    hash), whatever the languages are. Only their counts and the sums reach the driver, so what it
    holds depends on the number of languages, not on the corpus.
    """
    counts = stored(
        documents.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
        .transform(map_batches, _counter, "lang string, is_word boolean, key bigint, n bigint")
        .groupBy("lang", "is_word", "key").agg(F.sum("n").alias("n")), "language-counts")
    by_use = Window.partitionBy("lang").orderBy(F.desc("n"), "key")
    common = counts.where("is_word and key <> 0").withColumn("place", F.row_number().over(by_use)) \
        .where(F.col("place") <= common_words).select("key").distinct()  # 0: no letter or digit
    keys = np.sort(np.array([r["key"] for r in common.collect()], np.int64).view(np.uint64))
    # Words that are not common share a cell.
    cells = counts.join(F.broadcast(common.withColumn("is_common", F.lit(True))), "key", "left").groupBy(
        "lang", "is_word", F.when(~F.col("is_word") | F.col("is_common"), F.col("key")).alias("key")
    ).agg(F.sum("n").alias("n")).collect()
    langs = {lang: row for row, lang in enumerate(sorted({r["lang"] for r in cells}))}
    chars, words = np.zeros((len(langs), CLASSES)), np.zeros((len(langs), len(keys) + 1))
    for lang, is_word, key, n in cells:
        if not is_word:
            chars[langs[lang], key] = n
        elif key is None:
            words[langs[lang], -1] = n
        else:
            words[langs[lang], np.searchsorted(keys, np.uint64(key % 2**64))] = n
    return References(keys, *[part / np.maximum(part.sum(axis=1, keepdims=True), 1) for part in (chars, words)])


def base_figures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated three-word windows per text."""
    rows = len(offsets) - 1
    words = find_words(data, offsets)
    counts = words.counts()
    ends = np.concatenate(([0], np.cumsum((IS_WORD[data]) & ((data & 0xC0) != 0x80))))
    symbols = np.concatenate(([0], np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))))
    # Lines: between line feeds and the ends of texts; equal ones have equal bytes.
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    start = start[start < len(data)]
    stop = np.minimum(np.append(start[1:], len(data)), len(data))
    owner = np.searchsorted(offsets, start, side="right") - 1
    stop = stop - ((stop > start) & (data[np.maximum(stop - 1, 0)] == 10) & (stop > 0))
    written = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
    start, stop, owner = start[written], stop[written], owner[written]
    lines = range_hashes(BYTES[data], start, stop, WORD_BASE) if len(start) else np.empty(0, np.uint64)
    order = np.lexsort((lines, owner))
    same = (lines[order][1:] == lines[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    dup_lines = np.bincount(owner[order][1:][same], minlength=rows)
    # Words under three-word windows that the text has twice or more.
    at, grams = words.grams(3)
    window_row = words.row[at]
    order = np.lexsort((grams, window_row))
    same = (grams[order][1:] == grams[order][:-1]) & (window_row[order][1:] == window_row[order][:-1])
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(words.start), dtype=bool)
    hit = at[order[twice]]
    for k in range(3):
        covered[hit + k] = True
    return {
        "n_words": counts,
        "word_chars": np.diff(ends[offsets]),
        "n_symbols": np.diff(symbols[offsets]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(words.row[covered], minlength=rows),
    }


FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _judge(references: References, most_char: float, most_word: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                base = base_figures(data, offsets)
                words = word_histogram(find_words(data, offsets, LETTER_BYTES), references.common)
                distance = [np.zeros(high - low), np.zeros(high - low)]
                for k, (counts, least, reference) in enumerate((
                        (char_histogram(data, offsets), LEAST_CHARS, references.chars),
                        (words, LEAST_WORDS, references.words))):
                    long = np.flatnonzero(counts.sum(axis=1) >= least)
                    if len(reference) and len(long):
                        distance[k][long] = _divergence(counts[long], reference)
                failed = (base["n_words"] < 50) | (100 * base["n_repeat_words"] > 50 * base["n_words"])
                kept = ~failed & (distance[0] <= most_char) & (distance[1] <= most_word)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), *[pa.array(base[f].astype(np.int64)) for f in FIGURES],
                     pa.array(failed), pa.array(kept), pa.array(distance[0]), pa.array(distance[1])],
                    names=["doc_id", *FIGURES, "base_failed", "kept", "char_distance", "word_distance"])
    return run


def judge_quality(documents: DataFrame, most_char: float = MOST_CHAR_DISTANCE,
                  most_word: float = MOST_WORD_DISTANCE, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document with its base figures, both distances and whether it is kept.

    A document fails the base rules with fewer than 50 words or when over half of its words lie
    in repeated three-word windows. Others are kept unless a distance exceeds its limit. Null
    texts count as empty; repeated rows are each judged. Documents without a language are judged like all others; with no
    language in the table at all, only the base rules decide.
    """
    references = language_references(documents, lang_col=lang_col, text_col=text_col)
    figures = ", ".join(f"{f} bigint" for f in FIGURES)
    return documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).transform(map_batches,
        _judge(references, most_char, most_word),
        f"doc_id bigint, {figures}, base_failed boolean, kept boolean, char_distance double, word_distance double")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base figures and quality verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"))
