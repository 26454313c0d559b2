"""Jaccard join of documents on word n-grams, by prefix trees over ordered n-gram sets.

Each document is its set of distinct n-gram hashes in ascending order, an order all documents
share. Two documents link when their sets' Jaccard similarity reaches the threshold.

1. Documents with the same set form one class; only one representative of a class goes on.
2. Similar sets differ in a bounded number of n-grams, so a set with more n-grams than that
   which no other set has can be left out. This is tried first on stretches of the order, a
   few n-grams at once, and then, for the few sets that remain, on single n-grams. Documents that
   merely share a passage with others go here, however many share it.
3. Similar sets differ in fewer n-grams than there are stretches, so they agree on a whole
   stretch at least (see ``_cuts``). Remaining sets that agree on one are connected to groups.
4. Each group's sets are stored in a prefix tree (``_tree_links``). A walk over it carries the
   overlap that all sets below a branch share, and leaves the branch as soon as the lengths
   that remain cannot reach the threshold. A group above a fixed volume is cut into blocks, and
   every pair of blocks is a task of its own, so no task holds more than two blocks.
5. Links connect classes to components (``components.connected``).
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.components import connected
from barlake.llm.tables import id_and_text, map_batches, possible_members, stored
from barlake.llm.words import LOWER_BYTES, U64, find_words, mix, text_slices
from barlake.session import read_table

CLASS_RATIO = 1.5  # growth of the size classes that share a number of stretches
BLOCK_GRAMS = 1 << 20  # n-grams of a group that one block holds: 8 MB


def gram_sets(text: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The ascending distinct n-gram hashes of every text, ASCII letters in lower case.

    A text with fewer than ``n`` words has its whole sequence as one n-gram; a text without
    words, or a null one, has none.
    """
    for low, high, data, offsets in text_slices(text):
        words = find_words(data, offsets, LOWER_BYTES)
        at, grams = words.grams(n)
        first = np.searchsorted(at, words.first)
        whole = words.sequences()
        counts = words.counts()
        for k in range(high - low):
            if counts[k] >= n:
                yield np.unique(grams[first[k]: first[k + 1]])
            else:
                yield whole[k: k + 1] if counts[k] else whole[:0]


def _classes(threshold: float, most: int) -> list[tuple[int, int, int, int]]:
    """(smallest size, largest size, stretches, spare) of the size classes up to ``most``.

    For sets of sizes a <= b with similarity t at least, b <= a / t, and they differ in at most
    a * (1 - t) / t n-grams. With one stretch more than that, they agree on one; with ``spare``
    more, they agree on more stretches than are empty in nearly every set.
    """
    out, low = [], 1
    while low <= most:
        high = max(low, int(low * CLASS_RATIO))
        differ = math.floor(high * (1 - threshold) / threshold + 1e-9)
        spare = 0
        if differ:
            for _ in range(4):
                empty = (differ + 1 + spare) * math.exp(-low / (differ + 1 + spare))
                spare = math.ceil(empty + 3 * math.sqrt(empty))
        out.append((low, high, differ + 1 + spare, spare))
        low = high + 1
    return out


def _cuts(grams: np.ndarray, classes, threshold: float) -> list[np.ndarray]:
    """Hashes of the stretches of one set, for each size class a similar smaller set may have.

    Agreeing on an empty stretch says nothing, so empty ones are left out. Only a set with more
    empty stretches than the class has to spare gives them too, which keeps the join whole.
    """
    n = len(grams)
    total = np.zeros(n + 1, dtype=U64)
    np.cumsum(mix(grams), out=total[1:])
    out = []
    for low, high, stretches, spare in classes:
        if low > n or high < threshold * n - 1e-9:
            continue
        edges = np.arange(1, stretches, dtype=U64) * U64(((1 << 64) - 1) // stretches)
        at = np.concatenate(([0], np.searchsorted(grams, edges), [n]))
        filled = at[1:] > at[:-1]
        if stretches - np.count_nonzero(filled) > spare:
            filled[:] = True
        salt = mix(np.arange(stretches, dtype=U64) + U64(low << 24))
        out.append(mix((total[at[1:]] - total[at[:-1]]) ^ salt)[filled])
    return out


def _sizer(n: int, threshold: float):
    """Size, digest and key of every document's set, and the number of its size classes."""
    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _classes(threshold, 1024)
        for batch in batches:
            found = []
            for grams in gram_sets(batch.column(1), n):
                classes = _enough(classes, len(grams), threshold)
                own = sum(low <= len(grams) and high >= threshold * len(grams) - 1e-9 for low, high, *_ in classes)
                digest = _digest(grams)
                found.append((len(grams), own, digest, _key(digest)))
            columns = list(zip(*found)) or [()] * 4
            types = (pa.int64(), pa.int32(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]],
                names=["_id", "n_shingles", "n_classes", "digest", "key"])
    return size


def _enough(classes: list, size: int, threshold: float) -> list:
    """The size classes, extended where a set is larger than all of them."""
    while size > classes[-1][1]:
        classes = _classes(threshold, 2 * classes[-1][1])
    return classes


def _parts(groups: list[tuple[int, list[np.ndarray]]]) -> pa.RecordBatch:
    """(owner, part) for every hash of every (key, hashes of each class).

    The owner is the key with the place of the class in its last three bits.
    """
    owners = [key | place for key, parts in groups for place in range(len(parts))]
    parts = [part.view(np.int64) for _, parts in groups for part in parts]
    return pa.RecordBatch.from_arrays([
        pa.array(np.repeat(np.array(owners, dtype=np.int64), [len(p) for p in parts])),
        pa.array(np.concatenate([np.empty(0, np.int64), *parts]))], names=["owner", "part"])


def _cutter(n: int, threshold: float):
    """The hashes of the stretches of every text's set."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _classes(threshold, 1024)
        for batch in batches:
            groups = []
            for grams in gram_sets(batch.column(1), n):
                classes = _enough(classes, len(grams), threshold)
                groups.append((_key(_digest(grams)), _cuts(grams, classes, threshold)))
            yield _parts(groups)
    return cut


def _stored_cutter(threshold: float):
    """The hashes of the stretches of every stored set, with the set's representative."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _classes(threshold, 1024)
        for batch in batches:
            groups = []
            for node, grams in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                classes = _enough(classes, len(grams) // 8, threshold)
                groups += [(node, [cut]) for cut in _cuts(np.frombuffer(grams, U64), classes, threshold)]
            yield _parts(groups)
    return cut


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of every stored set."""
    for batch in batches:
        yield _parts([(key, [np.frombuffer(grams, U64)]) for key, grams
                      in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())])


PARTS = "owner bigint, part bigint"


def _ruled_out(parts: DataFrame, sets: DataFrame, n_classes: str, threshold: float) -> DataFrame:
    """Keys of the sets with too many parts of their own to be similar to any other.

    A part that no other set has holds an n-gram, at least one, in which the set differs from
    every other. Sets have key and n. A set is ruled out when all its size classes are.

    Nearly every part occurs once, so grouping before the shuffle would merge nothing: it would
    widen the rows and spill. They are dealt out by part first.
    """
    own = parts.repartition("part").groupBy("part").agg(F.min("owner").alias("owner"), F.max("owner").alias("other")) \
        .where("owner = other").groupBy("owner").agg(F.count(F.lit(1)).alias("own"))
    may_differ = F.floor(F.col("n") * ((1 - threshold) / threshold) + 1e-9)
    return own.withColumn("key", F.expr("owner & -8")).join(sets, "key").where(F.col("own") > may_differ) \
        .groupBy("key").agg(F.count(F.lit(1)).alias("classes"), F.first(F.expr(n_classes)).alias("most")) \
        .where("classes = most").select("key")


def _digest(grams: np.ndarray) -> bytes:
    """128 bits that stand for the whole set."""
    with np.errstate(over="ignore"):
        sums = (mix(grams).sum(dtype=U64), mix(grams ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64))
    return np.array(sums, dtype=U64).tobytes()


def _key(digest: bytes) -> int:
    """61 bits of a digest, with three bits free at the end."""
    return int.from_bytes(digest[:8], "little", signed=True) & -8


def _tree_links(sets: list[np.ndarray], threshold: float, split: int | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) of similar sets, found on a prefix tree.

    With ``split``, only pairs with one side below and one side from that index on count.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    sizes = np.array([len(sets[i]) for i in order])
    side = None if split is None else np.array(order) < split
    # How many leading n-grams each set shares with the next one: the depth of their branch.
    shared = np.zeros(len(sets), dtype=np.int64)
    for k in range(len(order) - 1):
        a, b = sets[order[k]], sets[order[k + 1]]
        m = min(len(a), len(b))
        unequal = np.flatnonzero(a[:m] != b[:m])
        shared[k] = unequal[0] if len(unequal) else m
    owner = np.repeat(np.arange(len(order)), sizes)
    grams = np.concatenate([sets[i] for i in order])
    by_gram = np.argsort(grams, kind="stable")
    owner, grams = owner[by_gram], grams[by_gram]

    lefts, rights = [], []
    overlap = np.zeros(len(order), dtype=np.int64)
    stack = [(0, len(order), 0, np.arange(len(order)), overlap)]
    while stack:
        low, high, depth, others, overlap = stack.pop()
        others, overlap = others[others > low], overlap[others > low]
        if not len(others):
            continue
        path = sets[order[low]]
        end = len(path) if high - low == 1 else int(shared[low: high - 1].min())
        if end > depth:
            a = np.searchsorted(grams, path[depth:end], side="left")
            b = np.searchsorted(grams, path[depth:end], side="right")
            run = b - a
            held = owner[np.repeat(a - np.concatenate(([0], np.cumsum(run)[:-1])), run) + np.arange(run.sum())]
            overlap = overlap + np.bincount(held, minlength=len(order))[others]
        # The most that the branch's sets and the other set can still share.
        longest = sizes[low:high].max()
        smallest = sizes[low:high].min()
        best = np.minimum(overlap + longest - end, sizes[others])
        need = threshold * (np.maximum(smallest, best) + sizes[others] - best)
        alive = best >= need - 1e-9
        others, overlap = others[alive], overlap[alive]
        if high - low == 1:
            union = sizes[low] + sizes[others] - overlap
            hit = others[overlap >= threshold * union - 1e-9]
            if side is not None:
                hit = hit[side[hit] != side[low]]
            lefts.append(np.full(len(hit), order[low]))
            rights.append(np.array(order)[hit])
            continue
        cut = [low, *(low + 1 + np.flatnonzero(shared[low: high - 1] == end)).tolist(), high]
        for a, b in zip(cut[:-1], cut[1:]):
            stack.append((a, b, end, others, overlap))
    if not lefts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(lefts), np.concatenate(rights)


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` sets the smallest index it reaches over the pairs."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, root[left])
        new = np.minimum(new, new[new])
        if np.array_equal(new, root):
            return root
        root = new


LINKS = "node bigint, root bigint, links bigint"


def _joiner(threshold: float):
    """Join the sets of every task; a task's rows come together, one side after the other."""

    def found(rows: list[tuple]) -> pa.RecordBatch:
        ids = np.array([r[0] for r in rows], dtype=np.int64)
        copies = np.array([r[1] for r in rows], dtype=np.int64)
        # Side 0: the pairs inside one block; sides 1 and 2: only those between two blocks.
        sides = [r[2] for r in rows]
        split = sides.index(2) if sides[0] == 1 and sides[-1] == 2 else None
        if sides[0] and split is None:
            left = right = np.empty(0, np.int64)
        else:
            left, right = _tree_links([np.frombuffer(r[3], U64) for r in rows], threshold, split)
        root = _roots(len(rows), left, right)
        links = np.bincount(left, copies[right], len(rows)) + np.bincount(right, copies[left], len(rows))
        hit = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[hit]), pa.array(ids[root[hit]]), pa.array(links[hit].astype(np.int64))],
            names=["node", "root", "links"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = None, []
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for here, *row in zip(*columns):
                if here != task:
                    if len(rows) > 1:
                        yield found(rows)
                    task, rows = here, []
                rows.append(row)
        if len(rows) > 1:
            yield found(rows)
    return join


def _set_maker(n: int):
    """The sets of texts, where they are those of the digest in column 2."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(gram_sets(batch.column(1), n))
            table = pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[3:], pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["_id", "key", "n", "copies", "grams"])
            same = [_digest(s) == d for s, d in zip(sets, batch.column(2).to_pylist())]
            yield table.filter(pa.array(same, pa.bool_()))
    return make


def near_copies(documents: DataFrame, n: int = 5, threshold: float = 0.8,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, n_links.

    ``n_shingles`` is the size of the document's set, ``component_id`` the smallest id it
    reaches over links (itself included) and ``n_links`` the number of documents it links with.
    Texts without words (also null and empty ones) link with nothing. Repeated rows link like
    copies; rows that share an id count as one node. A null id gives a null component unless
    the document has copies with an id.
    """
    source = id_and_text(documents, id_col, text_col)
    sketches = stored(
        source.transform(map_batches, _sizer(n, threshold),
                         "_id bigint, n_shingles bigint, n_classes int, digest binary, key bigint"), "near-copies")
    classes = stored(
        sketches.where("n_shingles > 0").groupBy("digest").agg(
            F.min("_id").alias("class_id"), F.count(F.lit(1)).alias("copies"),
            F.first("n_shingles").alias("n"), F.first("n_classes").alias("n_classes"), F.first("key").alias("key")),
        "near-copies")

    # The stretches are many times the sketches, so they are made for the representatives alone
    # and go straight to their count.
    copies = sketches.join(classes, "digest").where("_id <> class_id").select("_id")
    suspects, others = possible_members(source, "_id", copies)
    alone = suspects.join(classes.select(F.col("class_id").alias("_id")).hint("merge"), "_id", "left_semi")
    parts = others.unionByName(alone).transform(map_batches, _cutter(n, threshold), PARTS)
    sizes = classes.select("key", "n", "n_classes")
    members = stored(classes.join(_ruled_out(parts, sizes, "n_classes", threshold), "key", "left_anti"), "near-copies")

    # The candidates grow with the corpus, so they are never broadcast, at any size.
    candidates, _ = possible_members(source, "_id", members.select("class_id"))
    wanted = members.select(F.col("class_id").alias("_id"), "digest", "key", "n", "copies")
    sets = stored(
        candidates.join(wanted.hint("merge"), "_id").select("_id", "_text", "digest", "key", "n", "copies")
        .transform(map_batches, _set_maker(n), "_id bigint, key bigint, n bigint, copies bigint, grams binary"),
        "near-copies")
    parts = sets.select("key", "grams").transform(map_batches, _grams, PARTS)
    sets = stored(sets.join(_ruled_out(parts, sets.select("key", "n"), "1", threshold), "key", "left_anti")
                  .dropDuplicates(["key"]), "near-copies")

    cuts = stored(sets.select("_id", "grams").transform(map_batches, _stored_cutter(threshold), PARTS)
                  .withColumnRenamed("owner", "_id"), "near-copies")
    # The least member is joined back, so Spark can split a stretch that very many sets have.
    least = cuts.groupBy("part").agg(F.min("_id").alias("least"), F.max("_id").alias("last")).where("least < last")
    groups = connected(cuts.join(least, "part").select("_id", "least"), "_id", "least")

    grouped = sets.join(groups.select(F.col("node").alias("_id"), F.col("component").alias("grp")), "_id")
    blocks = grouped.groupBy("grp").agg(
        F.ceil(F.sum("n") / F.lit(BLOCK_GRAMS)).cast("int").alias("blocks"))
    sets = grouped.join(blocks, "grp")
    own, other = F.pmod(F.xxhash64("_id"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = sets.withColumn("own", own.cast("int")).withColumn("other", other).select(
        F.struct("grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("task"),
        "_id", "copies", F.when(F.expr("own = other"), 0).when(F.expr("own < other"), 1).otherwise(2).alias("side"), "grams")
    links = stored(
        tasks.repartition("task").sortWithinPartitions("task", "side", "_id")
        .transform(map_batches, _joiner(threshold), LINKS), "near-copies")

    joined = connected(links.select("node", "root"), "node", "root")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = classes.join(joined, classes["class_id"] == joined["node"], "left").drop("node").join(
        counts, F.col("class_id") == counts["node"], "left").select(
        "digest", F.coalesce("component", "class_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("_id", "n_shingles", "digest").join(found, "digest", "left").select(
        F.col("_id").alias("doc_id"), "n_shingles",
        F.coalesce("component_id", "_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def without_near_copies(documents: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """The document with the smallest id of each component, and all that are in none.

    Rows that share an id stay or go together.
    """
    copies = stored(near_copies(documents, n, threshold).where("doc_id <> component_id").select("doc_id"),
                    "near-copies")
    suspects, others = possible_members(documents, "doc_id", copies)
    return others.unionByName(
        suspects.join(copies.hint("merge"), "doc_id", "left_anti").select(documents.columns))


def corpus_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word sets are at least 90% alike."""
    return near_copies(read_table(spark, folder, "documents"), 3, 0.9)
