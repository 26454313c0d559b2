"""Find word sequences that repeat back to back at least three times, and collapse them.

A run is a stretch of consecutive words with smallest period q (words q apart are equal), long
enough and not to be extended by a word on either side. Its length need not be a multiple of q.

Recursive frequency splitting finds where runs can lie. In a run of three periods every word
occurs three times, so a word that is rarer in its segment is in no run there and splits it. The
pieces are counted again, until no segment has such a word. Ordinary text is gone after a few
levels. What survives is scanned lag by lag: a run of period q holds a block of q words, starting
at a multiple of q, that the next q words repeat. So a lag needs one comparison of hashes every q
words, and all lags of a segment of n words need about n ln n.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tables import id_and_text, map_batches
from barlake.llm.words import GRAM_BASE, U64, find_words, mix, powers, text_slices

PERIODS = 3
PROBES = 1 << 20  # comparisons made at once

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def surviving_segments(codes: np.ndarray, rows: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """(first position, length) of the segments in which every word occurs three times.

    ``codes`` numbers the words; ``rows`` says which text each is from and never decreases.
    """
    starts, lengths = [], []
    at, segment = np.arange(len(codes)), rows
    while len(at):
        new = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(segment) != 0)))
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(at)))
        segment = np.cumsum(new) - 1
        long = (length >= shortest)[segment]
        at, segment = at[long], segment[long]
        _, word, count = np.unique(segment * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        rare = count[word] < PERIODS
        unsettled = np.zeros(len(length), dtype=bool)
        unsettled[segment[rare]] = True
        settled = np.unique(segment[~unsettled[segment]])
        starts.append(at[np.searchsorted(segment, settled)])
        lengths.append(length[settled])
        left = unsettled[segment] & ~rare
        at, segment = at[left], segment[left]
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(starts), np.concatenate(lengths)


class Lags:
    """Lag scan over several segments laid end to end, the longest first.

    ``codes`` numbers the different words from 0.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, shortest: int):
        order = np.argsort(-lengths, kind="stable")
        self.lengths, self.shortest = lengths[order], shortest
        self.ends = np.cumsum(self.lengths + 1)
        within = np.arange(self.ends[-1]) - np.repeat(self.ends - self.lengths - 1, self.lengths + 1)
        self.origin = within + np.repeat(starts[order], self.lengths + 1)
        values = codes[np.minimum(self.origin, len(codes) - 1)].astype(U64)
        values[self.ends - 1] = len(codes) + np.arange(len(order))  # equal to nothing else
        values = mix(values + U64(1))
        self.total = np.concatenate((np.zeros(1, U64), np.cumsum(values * powers(GRAM_BASE, len(values)), dtype=U64)))
        self.back = powers(pow(GRAM_BASE, -1, 1 << 64), len(self.total))

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``a`` on are those from ``b`` on."""
        return (self.total[a + length] - self.total[a]) * self.back[a] \
            == (self.total[b + length] - self.total[b]) * self.back[b]

    def _reach(self, a: np.ndarray, lag: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` on (step 1) or before it (step -1) equal those ``lag`` later."""
        low = np.zeros(len(a), dtype=np.int64)
        high = len(self.total) - 1 - lag - a if step > 0 else a.copy()
        while np.any(low < high):
            middle = (low + high + 1) // 2
            start = a if step > 0 else a - middle
            same = self._equal(start, start + lag, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first position in the given codes, length, period) of every run."""
        most = int(self.lengths[0]) // PERIODS
        lags = np.arange(1, most + 1)
        # A lag concerns only segments that can hold its runs: the first ones.
        several = np.searchsorted(-self.lengths, -np.maximum(PERIODS * lags, self.shortest), side="right")
        probes = np.maximum(self.ends[several - 1] // lags - 1, 0)
        group = np.cumsum(probes) // PROBES
        found, covered = [], np.zeros(len(self.total), dtype=np.int64)
        for g in np.unique(group):
            lag = np.repeat(lags[group == g], probes[group == g])
            counts = probes[group == g]
            at = (np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts)) * lag
            # Inside a run of a smaller period only its multiples match.
            new = np.flatnonzero((covered[at] < at + 2 * lag) & self._equal(at, at + lag, lag))
            at, lag = at[new], lag[new]
            if not len(at):
                continue
            same = (np.diff(at) == lag[1:]) & (np.diff(lag) == 0)  # the same stretch goes on
            at, lag = at[np.concatenate(([True], ~same))], lag[np.concatenate(([True], ~same))]
            start = at - self._reach(at, lag, -1)
            end = at + self._reach(at, lag, 1) + lag
            good = end - start >= np.maximum(PERIODS * lag, self.shortest)
            start, end, lag = start[good], end[good], lag[good]
            order = np.lexsort((lag, end, start))
            start, end, lag = start[order], end[order], lag[order]
            least = np.concatenate(([True], (np.diff(start) != 0) | (np.diff(end) != 0)))[: len(start)]
            start, end, lag = start[least], end[least], lag[least]
            found.append((self.origin[start], end - start, lag))
            np.maximum.at(covered, start, end)
            covered = np.maximum.accumulate(covered)
        if not found:
            return (np.empty(0, np.int64),) * 3
        return tuple(np.concatenate(column) for column in zip(*found))


def find_runs(hashes: np.ndarray, rows: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, length, period) of all runs in the given texts, by first word and period."""
    _, codes = np.unique(hashes, return_inverse=True)
    starts, lengths = surviving_segments(codes, rows, shortest)
    if not len(starts):
        return (np.empty(0, np.int64),) * 3
    start, length, period = Lags(codes, starts, lengths, shortest).runs()
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapser(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, sizes, kept = [], [], []
            for low, high, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                start, length, period = find_runs(words.hashes, words.row, shortest)
                row = words.row[start]
                runs.append((start - words.first[row], length, period))
                sizes.append(np.bincount(row, minlength=high - low))
                change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                stays = np.cumsum(change)[:-1] == 0
                text = data.tobytes()
                for k in range(high - low):
                    own = text[offsets[k]: offsets[k + 1]].split()
                    if sizes[-1][k]:
                        own = [own[i] for i in np.flatnonzero(stays[words.first[k]: words.first[k + 1]])]
                    kept.append(b" ".join(own).decode("utf-8", "replace"))
            if not kept:
                continue
            columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*runs)]
            ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=list(ARROW_RUN))),
                pa.array(kept, pa.string())], names=["doc_id", "runs", "text"])
    return run


def collapse_runs(documents: DataFrame, shortest: int = 24, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, runs (start, length, period; words count from 0), text.

    A run has ``shortest`` words and three periods at least. ``text`` keeps the first period of
    each run and all words outside runs, one space between. Null and empty texts have no runs and
    an empty text. Repeated rows and rows without an id are handled like any other.
    """
    return id_and_text(documents, id_col, text_col).transform(
        map_batches, _collapser(shortest), f"doc_id bigint, runs {RUNS}, text string")


def runs_digest(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run with the most periods, and checksums.

    Of runs with equally many periods the first counts, then the one with the smaller period.
    A document without runs has nulls there.
    """
    best = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (most, r) -> if(most is null or r.length * most.period > most.length * r.period, r, most))""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapse_runs(documents).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
