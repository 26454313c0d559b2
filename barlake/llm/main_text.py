"""Extract the main text of web pages with a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks, each with the tags and classes above it and
its own words (``read_blocks``). A bidirectional LSTM in numpy reads the whole sequence and says
for every block whether it belongs to the article, so a block is judged by what stands before
and after it as well.

Pages carry no labels. The network learns from those that mark their parts themselves: what lies
in ``article`` or ``main`` is text, unless a menu, header, footer, sidebar, form, advert, notice
or comment section is around it (``marked``). These two tags are hidden on part of the training
pages, so that the network also learns to do without them.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from heapq import heappush, heapreplace
from typing import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import map_batches
from barlake.llm.words import LETTER_BYTES, find_words
from barlake.session import read_table

PATH_BITS = 192  # hashed tags and classes above a block
WORD_BITS = 32  # hashed words of a block
INPUTS = PATH_BITS + WORD_BITS + 4
UNITS = 12  # hidden units per direction
SAMPLE = 400  # pages the network is trained on at most
STEPS, BATCH, RATE = 150, 24, 0.02
HIDDEN_SHARE = 0.25  # training pages whose article and main tags are hidden
CELLS = 40_000  # blocks, with padding, that the network reads at once

RAW = "script|style|noscript|template|textarea|iframe|svg|title|select|object"
# Quotes only hold a value after "=". One that never closes is a character like any other.
VALUE = r"""\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+))"""
ATTRIBUTE = re.compile(rf"([^\s/>][^\s/>=]*+)(?:{VALUE})?+")
ATTRIBUTES = rf"(?:[\s/]++|{ATTRIBUTE.pattern.replace('([', '(?:[')})*+"
# A start tag that the page ends in runs to the end, which keeps the search linear.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*>", re.S | re.I)
NAMING = frozenset(("class", "id", "role"))
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr img""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends an open one of the second kind.
ENDS = {"li": ("li",), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"),
        "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}

ARTICLE = frozenset(("article", "main", "role-main"))
AROUND = frozenset("""nav header footer aside form button dialog menu ad ads advert advertisement banner sponsored
promo cookie cookies consent notice popup modal comment comments disqus sidebar breadcrumb breadcrumbs navbar
share social related newsletter subscribe""".split())


def _bit(name: str) -> int:
    return 1 << (crc32(name.encode()) % PATH_BITS)


HIDDEN_BITS = np.array([crc32(n.encode()) % PATH_BITS for n in sorted(ARTICLE)])


@dataclass
class Blocks:
    """The text blocks of one page: text, hashed path, share of linked text, and the marks."""

    text: list[str] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    linked: list[float] = field(default_factory=list)
    marked: list[bool] = field(default_factory=list)
    has_marks: bool = False


def read_blocks(page: str) -> Blocks:
    """Cut a page into text blocks. Inline tags don't end a block; white space in it is one space."""
    out, parts, in_link = Blocks(), [], 0
    # Open elements: name, hashed path down to it, whether in an article, whether in a part around it.
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    open_: dict[str, int] = {}

    def close_block() -> None:
        nonlocal in_link
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                _, path, article, around = stack[-1]
                out.text.append(text)
                out.path.append(path)
                out.linked.append(min(1.0, in_link / len(text)))
                out.marked.append(article and not around)
            parts.clear()
        in_link = 0

    def pop(name: str) -> None:
        while stack[-1][0] != name:
            open_[stack.pop()[0]] -= 1
        open_[stack.pop()[0]] -= 1

    def add(text: str) -> None:
        nonlocal in_link
        if text:
            parts.append(text)
            if open_.get("a"):
                in_link += len(text)

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at: token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if token[0][-1] != ">":
            add(token[0])
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            close_block()
        if token[2]:
            if open_.get(name):
                pop(name)
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            if open_.get("p"):
                pop("p")
            for other in ENDS.get(name, ()):
                if stack[-1][0] == other:
                    pop(other)
        words = {name}
        for key, *values in ATTRIBUTE.findall(token[4]) if token[4] else ():
            if key.lower() not in NAMING:
                continue
            found = "".join(values).lower()
            words.update(re.split(r"[\s_-]+", found))
            if found == "main" and key.lower() == "role":
                words.add("role-main")
        _, path, article, around = stack[-1]
        for word in words:
            path |= _bit(word)
        starts = not words.isdisjoint(ARTICLE)
        out.has_marks |= starts
        around = around or (not words.isdisjoint(AROUND) and not starts)
        stack.append((name, path, article or starts, around))
        open_[name] = open_.get(name, 0) + 1
    add(page[at:])
    close_block()
    return out


def inputs(pages: list[Blocks]) -> np.ndarray:
    """One row per block of all pages: path, words, length, links and place in the page."""
    texts = [t.encode("utf-8", "replace") for p in pages for t in p.text]
    paths = b"".join(path.to_bytes(PATH_BITS // 8, "little") for p in pages for path in p.path)
    out = np.zeros((len(texts), INPUTS), dtype=np.float32)
    if not texts:
        return out
    out[:, :PATH_BITS] = np.unpackbits(
        np.frombuffer(paths, np.uint8).reshape(len(texts), -1), axis=1, bitorder="little")
    length = np.array([len(t) for t in texts])
    words = find_words(np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum(length))), LETTER_BYTES)
    cell = words.row * WORD_BITS + (words.hashes % np.uint64(WORD_BITS)).astype(np.int64)
    counts = np.bincount(cell, minlength=len(texts) * WORD_BITS).reshape(len(texts), WORD_BITS)
    out[:, PATH_BITS:-4] = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    out[:, -4] = np.log1p(length) / 8
    out[:, -3] = np.concatenate([p.linked for p in pages])
    out[:, -2] = np.concatenate([np.arange(len(p.text)) / max(1, len(p.text)) for p in pages])
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Labeller:
    """A bidirectional LSTM over block sequences, laid out as (place, page, value)."""

    def __init__(self):
        rng = np.random.default_rng(5)
        self.weights = {"out": rng.normal(0, 0.2, 2 * UNITS + 1)}
        for side in ("forward", "backward"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.1, (INPUTS, 4 * UNITS))
            self.weights[f"{side}_state"] = rng.normal(0, 0.2, (UNITS, 4 * UNITS))

    def _read(self, x: np.ndarray, real: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States after each place; padding leaves the state as it is."""
        given = x @ self.weights[f"{side}_in"]
        state = np.zeros((x.shape[1], UNITS))
        memory, out = np.zeros_like(state), np.empty((*x.shape[:2], UNITS))
        for k in range(len(x)):
            z = given[k] + state @ self.weights[f"{side}_state"]
            take, forget, show = np.split(_sigmoid(z[:, : 3 * UNITS]), 3, axis=1)
            fresh = np.tanh(z[:, 3 * UNITS:])
            new = forget * memory + take * fresh
            shown = np.tanh(new)
            here = real[k][:, None]
            if keep is not None:
                keep.append((state, memory, take, forget, show, fresh, shown, here))
            state = np.where(here, show * shown, state)
            memory = np.where(here, new, memory)
            out[k] = state
        return out

    def predict(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        out = self.weights["out"]
        ahead, back = self._read(x, real, "forward"), self._read(x[::-1], real[::-1], "backward")[::-1]
        return _sigmoid(ahead @ out[:UNITS] + back @ out[UNITS:-1] + out[-1])

    def gradients(self, x: np.ndarray, real: np.ndarray, answer: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over all blocks, backwards through the sequence."""
        out, kept = self.weights["out"], {"forward": [], "backward": []}
        ahead = self._read(x, real, "forward", kept["forward"])
        back = self._read(x[::-1], real[::-1], "backward", kept["backward"])[::-1]
        guess = _sigmoid(ahead @ out[:UNITS] + back @ out[UNITS:-1] + out[-1])
        error = np.where(real, guess - answer, 0) / real.sum()
        change = {"out": np.concatenate((np.einsum("tb,tbh->h", error, ahead),
                                         np.einsum("tb,tbh->h", error, back), [error.sum()]))}
        for side, part, own, given in (("forward", out[:UNITS], error, x),
                                       ("backward", out[UNITS:-1], error[::-1], x[::-1])):
            recur = self.weights[f"{side}_state"]
            d_state = np.zeros((x.shape[1], UNITS))
            d_memory, d_recur, d_z = np.zeros_like(d_state), np.zeros_like(recur), np.zeros((*x.shape[:2], 4 * UNITS))
            for k in range(len(x) - 1, -1, -1):
                state, memory, take, forget, show, fresh, shown, here = kept[side][k]
                d_state = d_state + own[k][:, None] * part
                through = np.where(here, d_state, 0)
                d_new = np.where(here, d_memory, 0) + through * show * (1 - shown * shown)
                d_z[k] = np.hstack((d_new * fresh * take * (1 - take), d_new * memory * forget * (1 - forget),
                                    through * shown * show * (1 - show), d_new * take * (1 - fresh * fresh)))
                d_recur += state.T @ d_z[k]
                d_state = np.where(here, 0, d_state) + d_z[k] @ recur.T
                d_memory = np.where(here, d_new * forget, d_memory)
            change |= {f"{side}_state": d_recur, f"{side}_in": np.einsum("tbi,tbz->iz", given, d_z, optimize=True)}
        return change

    def train(self, pages: list[np.ndarray], answers: list[np.ndarray]) -> None:
        """Adam over random batches of pages, some with their article tags hidden."""
        rng = np.random.default_rng(13)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        spread = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, STEPS + 1):
            chosen = rng.choice(len(pages), min(BATCH, len(pages)), replace=False)
            x, real = padded([pages[k] for k in chosen])
            answer, _ = padded([answers[k][:, None] for k in chosen])
            hidden = np.flatnonzero(rng.random(len(chosen)) < HIDDEN_SHARE)
            x[:, hidden[:, None], HIDDEN_BITS] = 0
            for k, g in self.gradients(x, real, answer[:, :, 0]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                ahead = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] = self.weights[k] - RATE * (1 - step / (STEPS + 1)) * ahead
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, as (place, page, value), and which places are real."""
    length = np.array([len(p) for p in pages])
    x = np.zeros((length.max(), len(pages), pages[0].shape[1]), dtype=np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k] = page
    return x, np.arange(length.max())[:, None] < length


def main_blocks(labeller: Labeller, pages: list[Blocks]) -> list[np.ndarray]:
    """For every page, which of its blocks belong to the article."""
    cuts = np.concatenate(([0], np.cumsum([len(p.text) for p in pages]))).astype(int)
    values = inputs(pages)
    out = [np.zeros(0, dtype=bool)] * len(pages)
    # Pages of similar length are read together, longest first.
    order = [int(k) for k in np.argsort(-np.diff(cuts), kind="stable") if cuts[k + 1] > cuts[k]]
    while order:
        size = max(1, CELLS // int(cuts[order[0] + 1] - cuts[order[0]]))
        group, order = order[:size], order[size:]
        x, real = padded([values[cuts[k]: cuts[k + 1]] for k in group])
        guess = labeller.predict(x, real)
        for place, k in enumerate(group):
            out[k] = guess[: cuts[k + 1] - cuts[k], place] >= 0.5
    return out


def _least_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``SAMPLE`` least keys of the marked pages with text; pages above them aren't parsed."""
    least: list[int] = []  # negated, the greatest key first
    for batch in batches:
        for key, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            if len(least) == SAMPLE and key >= -least[0]:
                continue
            blocks = read_blocks(page.as_py())
            if blocks.has_marks and blocks.text:
                (heappush if len(least) < SAMPLE else heapreplace)(least, -key)
    yield pa.RecordBatch.from_arrays([pa.array([-k for k in least], pa.int64())], names=["key"])


def learn_blocks(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> Labeller | None:
    """Train on the ``SAMPLE`` marked pages with the least hashed ids; None without any."""
    key = F.xxhash64(F.col(id_col))
    marked = pages.where(F.col(html_col).isNotNull()).select(key.alias("key"), F.col(html_col).cast("string")) \
        .transform(map_batches, _least_marked, "key bigint")
    keys = [r["key"] for r in marked.orderBy("key").limit(SAMPLE).collect()]
    if not keys:
        return None
    rows = pages.where(key.isin(keys) & F.col(html_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), F.col(html_col).cast("string").alias("html")).limit(2 * SAMPLE).collect()
    read = [read_blocks(r["html"]) for r in sorted(rows, key=lambda r: (r["id"] or "", r["html"]))]
    read = [p for p in read if p.has_marks and p.text]
    if not read:
        return None
    labeller = Labeller()
    labeller.train([inputs([p]) for p in read], [np.array(p.marked, dtype=np.float32) for p in read])
    return labeller


def _extractor(labeller: Labeller | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                pages = [read_blocks(page or "") for page in rows.column(2).to_pylist()]
                chosen = main_blocks(labeller, pages) if labeller else [p.marked for p in pages]
                texts = [" ".join(t for t, own in zip(p.text, c) if own) for p, c in zip(pages, chosen)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return run


def extract_main_text(pages: DataFrame, labeller: Labeller | None, id_col: str = "page_id",
                      url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points).

    The text has the page's article blocks in order, one space between. Null and empty pages
    have an empty text, as have pages without any article block. Repeated rows are read each.
    """
    return pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string")) \
        .transform(map_batches, _extractor(labeller), "page_id bigint, url string, text string, n_chars bigint")


def corpus_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, learn_blocks(pages))
