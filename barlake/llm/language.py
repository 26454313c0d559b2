"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions, labels every position with a
probability for each language, and the document's answer pools all positions. It is trained
with numpy by backpropagation through time on a bounded sample of labelled documents, and
applied to every document in the tasks that read it.

Long texts are read in pieces of a fixed number of bytes, side by side, so the cost follows the
length and every byte counts. White space and ASCII letters' case carry nothing about a language
that their neighbours don't, so runs of anything but letters are read as one gap.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import map_batches
from barlake.llm.words import text_slices
from barlake.session import read_table

UNITS = 8  # hidden units per direction
PIECE = 48  # bytes read at a time
SAMPLE_PER_LANGUAGE = 400  # labelled documents the network is trained on at most
STEPS, BATCH, RATE = 160, 192, 0.03
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Byte classes: 0 for anything but letters, ASCII letters in lower case, other bytes apart."""
    table = np.zeros(256, dtype=np.uint8)
    table[97:123] = np.arange(1, 27)
    table[65:91] = np.arange(1, 27)
    table[128:] = np.arange(27, 155)
    return table


SYMBOL = _symbols()
SYMBOLS = 155


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols by piece, filled positions per piece, text of each piece).

    Runs of non-letters count as one gap; every text starts a new piece.
    """
    symbol = SYMBOL[data]
    keep = symbol > 0
    keep[1:] |= symbol[:-1] > 0
    inside = offsets[:-1][offsets[:-1] < len(data)]
    keep[inside] = symbol[inside] > 0
    before = np.concatenate(([0], np.cumsum(keep)))[offsets]
    symbol = symbol[keep]
    length = np.diff(before)
    count = -(-length // PIECE)
    text = np.repeat(np.arange(len(length)), count)
    order = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = before[:-1][text] + order * PIECE
    filled = np.minimum(PIECE, before[1:][text] - start)
    padded = np.concatenate((symbol, np.zeros(PIECE, dtype=np.uint8)))
    table = np.lib.stride_tricks.sliding_window_view(padded, PIECE)[start] if len(start) else np.zeros((0, PIECE), np.uint8)
    return table, filled, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The weights of both directions and the output layer, and their use."""

    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(7)
        self.languages = languages
        self.weights = {}
        for side in ("forward", "backward"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.3, (SYMBOLS, 3 * UNITS)).astype(np.float32)
            self.weights[f"{side}_gates"] = rng.normal(0, 0.3, (UNITS, 2 * UNITS)).astype(np.float32)
            self.weights[f"{side}_new"] = rng.normal(0, 0.3, (UNITS, UNITS)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, (2 * UNITS + 1, len(languages))).astype(np.float32)

    def _read(self, symbols: np.ndarray, side: str, keep: list | None = None) -> Iterator[np.ndarray]:
        """The state after each position, in reading order; ``keep`` collects what training needs."""
        inputs, gates, new = (self.weights[f"{side}_{k}"] for k in ("in", "gates", "new"))
        state = np.zeros((symbols.shape[1], UNITS), dtype=np.float32)
        for row in symbols:
            x = inputs[row]
            both = _sigmoid(x[:, : 2 * UNITS] + state @ gates)
            update, reset = both[:, :UNITS], both[:, UNITS:]
            fresh = np.tanh(x[:, 2 * UNITS:] + (reset * state) @ new)
            if keep is not None:
                keep.append((row, state, update, reset, fresh))
            state = state + update * (fresh - state)
            yield state

    def label(self, table: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Per piece, the sum over its positions of each language's probability."""
        symbols = np.ascontiguousarray(table.T)
        forward = list(self._read(symbols, "forward"))
        out, total = self.weights["out"], np.zeros((len(table), len(self.languages)), dtype=np.float32)
        for k, state in enumerate(self._read(symbols[::-1], "backward")):
            at = len(symbols) - 1 - k
            score = np.exp(np.clip(forward[at] @ out[:UNITS] + state @ out[UNITS:-1] + out[-1], -30, 30))
            total += score * ((filled > at) / score.sum(axis=1))[:, None]
        return total

    def gradients(self, table: np.ndarray, filled: np.ndarray, answer: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over all positions, backwards through time."""
        symbols = np.ascontiguousarray(table.T)
        out, kept = self.weights["out"], {"forward": [], "backward": []}
        states = {"forward": np.array(list(self._read(symbols, "forward", kept["forward"]))),
                  "backward": np.array(list(self._read(symbols[::-1], "backward", kept["backward"])))[::-1]}
        both = np.concatenate((states["forward"], states["backward"]), axis=2)
        score = both @ out[:-1] + out[-1]
        score = np.exp(score - score.max(axis=2, keepdims=True))
        error = score / score.sum(axis=2, keepdims=True)
        error[:, np.arange(len(answer)), answer] -= 1
        error *= ((np.arange(PIECE)[:, None] < filled) / filled.sum())[:, :, None]
        change = {"out": np.vstack((np.einsum("tbh,tbc->hc", both, error), error.sum(axis=(0, 1))[None]))}
        to_state = error @ out[:-1].T
        for side, part in (("forward", to_state[:, :, :UNITS]), ("backward", to_state[::-1, :, UNITS:])):
            gates, new = self.weights[f"{side}_gates"], self.weights[f"{side}_new"]
            d_in, d_gates, d_new = (np.zeros_like(self.weights[f"{side}_{k}"]) for k in ("in", "gates", "new"))
            back = np.zeros_like(part[0])
            for k in range(len(part) - 1, -1, -1):
                row, state, update, reset, fresh = kept[side][k]
                back = back + part[k]
                d_fresh = back * update * (1 - fresh * fresh)
                through = d_fresh @ new.T
                d_both = np.hstack((back * (fresh - state) * update * (1 - update),
                                    through * state * reset * (1 - reset)))
                d_new += (reset * state).T @ d_fresh
                d_gates += state.T @ d_both
                np.add.at(d_in, row, np.hstack((d_both, d_fresh)))
                back = back * (1 - update) + through * reset + d_both @ gates.T
            change |= {f"{side}_in": d_in, f"{side}_gates": d_gates, f"{side}_new": d_new}
        return change

    def train(self, table: np.ndarray, filled: np.ndarray, answer: np.ndarray) -> None:
        """Adam over random batches with the same number of pieces of every language."""
        rng = np.random.default_rng(11)
        groups = [np.flatnonzero(answer == k) for k in range(len(self.languages))]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        spread = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, STEPS + 1):
            chosen = np.concatenate([rng.choice(g, max(1, BATCH // len(groups))) for g in groups])
            rate = RATE * (1 - step / (STEPS + 1))
            for k, g in self.gradients(table[chosen], filled[chosen], answer[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                ahead = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] = (self.weights[k] - rate * ahead).astype(np.float32)


def learn_languages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> Network | None:
    """Train on the labelled ``documents``; None without any.

    Per language, the documents with the least hashed ids take part, up to
    ``SAMPLE_PER_LANGUAGE``, with their whole texts.
    """
    from pyspark.sql import Window

    key = F.xxhash64(F.col(id_col))
    named = documents.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    order = Window.partitionBy("lang").orderBy("key", "id")
    sample = named.select(F.col(lang_col).cast("string").alias("lang"), key.alias("key"), F.col(id_col).alias("id")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLE_PER_LANGUAGE)
    rows = named.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("_text")).join(
        F.broadcast(sample.select("id", "lang")), "id").select("id", "_text", "lang").transform(map_batches,
        _read_whole, "id string, lang string, symbols binary, filled array<bigint>").toArrow() \
        .sort_by([("id", "ascending"), ("symbols", "ascending")])
    if not rows.num_rows:
        return None
    languages = sorted(set(rows.column("lang").to_pylist()))
    counts = [len(f) for f in rows.column("filled")]
    table = np.frombuffer(b"".join(rows.column("symbols").to_pylist()), np.uint8).reshape(-1, PIECE)
    filled = np.concatenate([np.asarray(f.values) for f in rows.column("filled")])
    answer = np.repeat([languages.index(x) for x in rows.column("lang").to_pylist()], counts)
    network = Network(languages)
    network.train(table, filled, answer)
    return network


def _read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols, lengths = [], []
        for low, high, data, offsets in text_slices(batch.column(1)):
            table, filled, text = pieces(data, offsets)
            first = np.searchsorted(text, np.arange(high - low + 1))
            for a, b in zip(first[:-1], first[1:]):
                symbols.append(table[a:b].tobytes())
                lengths.append(filled[a:b])
        out = pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.string()), batch.column(2), pa.array(symbols, pa.binary()),
             pa.array(lengths, pa.list_(pa.int64()))], names=["id", "lang", "symbols", "filled"])
        yield out.filter(pc.greater(pc.binary_length(out.column(2)), 0))


def _labeller(network: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1), 1 << 19):
                names, scores = np.full(high - low, UNKNOWN, dtype=object), np.zeros(high - low)
                lettered = np.asarray(pc.match_substring_regex(
                    pc.fill_null(batch.column(1).slice(low, high - low), ""), r"\p{L}"))
                table, filled, text = pieces(data, offsets)
                if network is not None and len(table):
                    total = np.zeros((high - low, len(network.languages)))
                    for k in range(0, len(table), 4096):
                        np.add.at(total, text[k: k + 4096], network.label(table[k: k + 4096], filled[k: k + 4096]))
                    best = total.argmax(axis=1)
                    sure = np.flatnonzero(lettered & (total.sum(axis=1) > 0))
                    names[sure] = np.array(network.languages, dtype=object)[best[sure]]
                    scores[sure] = np.minimum(1, total[sure, best[sure]] / total[sure].sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(names, pa.string()), pa.array(scores)],
                    names=["doc_id", "lang_pred", "score"])
    return run


def identify_languages(documents: DataFrame, network: Network | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score (the mean probability over all positions).

    Texts that are null or hold no letter get ``und`` and 0, and so does every text when there
    was nothing to learn from. Repeated rows are labelled each.
    """
    return documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).transform(map_batches,
        _labeller(network), "doc_id bigint, lang_pred string, score double")


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = learn_languages(documents.where(~held_out))
    return identify_languages(documents, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
