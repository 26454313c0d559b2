"""Predict toxicity labels with a classifier chain of linear models.

The labels are predicted one after the other: each model reads the words of a document and the
probabilities that the models before it gave. During training these come from out-of-fold
predictions, so a later model sees earlier probabilities as good as it will get them for new
documents, not better.

The models are fitted with numpy on a bounded sample of labelled documents and then applied to
every document in the tasks that read it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import map_batches
from barlake.llm.words import LETTER_BYTES, U64, WORD_BASE, find_words, range_hashes, text_slices
from barlake.session import read_table

BUCKETS = 1 << 18  # hashed words
STEMS = (4, 5, 6, 7, 8)  # bytes of a word's beginning
WORDS = 256  # words and beginnings a model reads: those that tell the label best
SAMPLE = 12_000  # labelled documents that the models are fitted on at most
FOLDS = 4


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word and of the beginnings of longer ones.

    Beginnings stand for words that share a stem. Punctuation at a word's end doesn't matter.
    """
    words = find_words(data, offsets, LETTER_BYTES)
    rows, hashes = [words.row], [words.hashes]
    values, length = LETTER_BYTES[data], words.end - words.start
    for stem in STEMS:
        longer = np.flatnonzero(length > stem)
        start = words.start[longer]
        rows.append(words.row[longer])
        hashes.append(range_hashes(values, start, start + stem, WORD_BASE) * U64(2 * stem + 1))
    return np.concatenate(rows), (np.concatenate(hashes) >> U64(46)).astype(np.int64)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word buckets of each text, before its other columns."""
    for batch in batches:
        bags = []
        for low, high, data, offsets in text_slices(pc.utf8_lower(batch.column(0))):
            row, bucket = word_buckets(data, offsets)
            both = np.unique(row * BUCKETS + bucket)
            cuts = np.searchsorted(both, np.arange(high - low + 1) * BUCKETS)
            bags += [(both[a:b] % BUCKETS).astype(np.int32) for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(bags, pa.list_(pa.int32())), *batch.columns[1:]], names=["bag", *batch.schema.names[1:]])


@dataclass
class Linear:
    """A logistic model over chosen words and earlier probabilities; the bias comes last."""

    words: np.ndarray
    weights: np.ndarray

    def predict(self, present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        inputs = np.hstack((present, earlier, np.ones((len(present), 1))))
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights, -30, 30)))


def _present(owner: np.ndarray, bucket: np.ndarray, words: np.ndarray, rows: int) -> np.ndarray:
    """1 where a text has a word, for the chosen words."""
    place = np.full(BUCKETS, -1, dtype=np.int16)
    place[words] = np.arange(len(words))
    at = place[bucket]
    out = np.zeros((rows, len(words)))
    hit = np.flatnonzero(at >= 0)
    out[owner[hit], at[hit]] = 1
    return out


def fit_linear(owner: np.ndarray, bucket: np.ndarray, earlier: np.ndarray, label: np.ndarray,
               rows: np.ndarray) -> Linear:
    """Fit one model on the chosen rows by Newton's method with a ridge penalty.

    Without rows, the model finds the label nowhere.
    """
    if not len(rows):
        return Linear(np.empty(0, np.int64), np.append(np.zeros(earlier.shape[1]), -30.0))
    inside = np.zeros(len(label), dtype=bool)
    inside[rows] = True
    yes = np.bincount(bucket[inside[owner] & (label[owner] == 1)], minlength=BUCKETS)
    all_ = np.bincount(bucket[inside[owner]], minlength=BUCKETS)
    share = label[rows].mean()
    # How far a word's documents depart from the average share of the label, in deviations.
    told = np.abs(yes - all_ * share) / np.sqrt(all_ * max(share * (1 - share), 1e-9) + 1)
    told[all_ < 5] = 0
    words = np.argsort(-told, kind="stable")[:WORDS]
    words = words[told[words] > 3]
    x = np.hstack((_present(owner, bucket, words, len(label))[rows], earlier[rows], np.ones((len(rows), 1))))
    y = label[rows]
    weights = np.zeros(x.shape[1])
    ridge = np.full(len(weights), 1.0)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    return Linear(words, weights)


def fit_chain(bags: Sequence[np.ndarray], labels: np.ndarray) -> list[Linear]:
    """One model per column of ``labels``, each reading the out-of-fold results of those before."""
    owner = np.repeat(np.arange(len(bags), dtype=np.int32), [len(b) for b in bags])
    bucket = np.concatenate([np.empty(0, np.int32), *bags])
    fold = np.arange(len(bags)) % FOLDS
    earlier, chain = np.empty((len(bags), 0)), []
    for label in labels.T:
        held_out = np.zeros(len(bags))
        for k in range(FOLDS):
            model = fit_linear(owner, bucket, earlier, label, np.flatnonzero(fold != k))
            rest = np.flatnonzero(fold == k)
            held_out[rest] = model.predict(_present(owner, bucket, model.words, len(bags))[rest], earlier[rest])
        chain.append(fit_linear(owner, bucket, earlier, label, np.arange(len(bags))))
        earlier = np.column_stack((earlier, held_out))
    return chain


def train(documents: DataFrame, labels: DataFrame, categories: Sequence[str],
          id_col: str = "doc_id", text_col: str = "text") -> list[Linear]:
    """Fit the chain for the 0/1 columns ``categories`` of ``labels``.

    Rows with a null label are left out. Of the rest, the ``SAMPLE`` rows with the least hashed
    ids take part, the same in every run.
    """
    known = labels.select(F.col(id_col).cast("long").alias("_label_id"),
                          *[F.col(c).cast("double").alias(f"_label_{k}") for k, c in enumerate(categories)]) \
        .na.drop().orderBy(F.xxhash64("_label_id"), "_label_id").limit(SAMPLE)
    names = [f"_label_{k}" for k in range(len(categories))]
    sample = documents.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text")) \
        .join(F.broadcast(known), F.col("_id") == F.col("_label_id")).select("_text", "_id", *names)
    rows = sample.transform(map_batches,
        _bags, "bag array<int>, _id bigint, " + ", ".join(f"{n} double" for n in names)).toArrow()
    rows = rows.sort_by([("_id", "ascending")])
    bags = [np.asarray(b.values) for b in rows.column("bag")]
    return fit_chain(bags, np.column_stack([rows.column(n).to_numpy() for n in names]))


def _scorer(chain: list[Linear], categories: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(pc.utf8_lower(batch.column(1))):
                owner, bucket = word_buckets(data, offsets)
                earlier = np.empty((high - low, 0))
                for model in chain:
                    present = _present(owner, bucket, model.words, high - low)
                    earlier = np.column_stack((earlier, model.predict(present, earlier)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), *[pa.array(c) for c in earlier.T.copy()]],
                    names=["doc_id", *categories])
    return run


def score_toxicity(documents: DataFrame, labels: DataFrame, categories: Sequence[str],
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and the probability of each category, in chain order.

    Null and empty texts get the probabilities of a text without any telling word. Repeated
    rows are scored each. Without any labelled document every probability is next to zero.
    """
    chain = train(documents, labels, categories, id_col, text_col)
    return documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).transform(map_batches,
        _scorer(chain, [f"p_{c}" for c in categories]),
        "doc_id bigint, " + ", ".join(f"p_{c} double" for c in categories))


def toxic_documents(documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """One row per document: doc_id, toxic, and the probabilities of low quality and toxicity.

    The labels tell quality and toxicity. Quality comes first in the chain: broken text often
    has words that clean toxic text has not.
    """
    judged = labels.withColumn("low_quality", 1 - F.col("quality"))
    scores = score_toxicity(documents, judged, ["low_quality", "toxic"])
    return scores.select("doc_id", (F.col("p_toxic") >= limit).alias("toxic"), "p_toxic", "p_low_quality")


def without_toxic(documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that the chain does not find toxic, unchanged and where they are.

    Each task judges the rows it reads and lets the rest pass, so no text is shuffled.
    """
    chain = train(documents, labels.withColumn("low_quality", 1 - F.col("quality")), ["low_quality", "toxic"])
    score, text = _scorer(chain, ["low_quality", "toxic"]), documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays(
                [pa.array(range(batch.num_rows), pa.int64()), batch.column(text)], names=["row", "text"])
            toxic = np.concatenate([np.zeros(0), *[np.asarray(s.column("toxic")) for s in score([texts])]])
            yield batch.filter(pa.array(toxic < limit))

    return documents.transform(map_batches, keep, documents.schema)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxic_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
