"""Mix sources to target weights: how many words of every document a training mix takes.

Each source gets a word budget. Its documents are put in a hash-random order, a prefix sum of
their sizes runs along that order, and the source is cut exactly where its budget ends; a
source whose budget exceeds its size is repeated whole first.

The prefix sum is distributed. The 64-bit random key is uniform, so its leading bits split a
source into equal ranges of the order. A running sum inside each range plus the total of the
ranges before it gives every document's position, and no task holds more than one range, also
when one source has most of the corpus. Everything is DataFrame functions.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tables import stored, unused
from barlake.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12  # each source's order is cut into 4,096 ranges


def word_count(text) -> F.Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most_epochs: float) -> DataFrame:
    """Word budget per source from ``source`` and ``source_size``, one row each.

    Sources in code-point order (null last) take the weights in turn, repeating. Together they
    get ``share`` times all words by weight, but none more than ``most_epochs`` times its size;
    what a full source cannot take goes to the others by weight. That settles at one water
    level L with target = min(cap, L * weight). With the sources sorted by cap / weight, L is
    the largest level that any source would see if all before it were full.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (order % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filled = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)

    def rest(total, part):
        return total - F.coalesce(F.sum(part).over(filled), F.lit(0.0))

    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", rest(F.col("words"), "cap") / rest(F.sum("weight").over(everything), "weight"))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size",
                F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(documents: DataFrame, weights: Sequence[float], share: float,
                most_epochs: float = 2.0, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, source.

    ``size`` is the document's number of words, ``target`` its source's budget and ``taken`` the
    words the mix takes from it, repeats counted. The documents of a source take its rounded
    budget exactly; the one on the cut gives a part of its words. The order depends only on
    the ids and ``seed``, so reruns agree. Null and empty texts have size 0 and give nothing;
    documents without a source form one source, and repeated rows count each.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    narrow = stored(
        documents.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
            key.alias("key"), word_count(F.col(text_col).cast("string")).alias("size"),
        ).withColumn("range", F.shiftright("key", 64 - RANGE_BITS)),
        "mixing",
    )
    ranges = narrow.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
        weights, share, most_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    t = targets.withColumnRenamed("source", "t_source")
    placed = placed.join(t, F.col("source").eqNullSafe(F.col("t_source"))).select(
        F.col("source").alias("p_source"), F.col("range").alias("p_range"),
        "offset", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (
        narrow.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(placed, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("range") == F.col("p_range")))
        .withColumn("epochs", epochs)
        .withColumn("left", budget - F.col("epochs") * F.col("source_size")
                    - F.col("offset") - F.col("before"))
        .withColumn("taken", F.col("epochs") * F.col("size")
                    + F.greatest(F.lit(0), F.least("left", "size")))
        .select("doc_id", "size", "source_size", "target", F.col("taken").cast("long"), "source")
    )


def mixed_documents(documents: DataFrame, mix: DataFrame, id_col: str = "doc_id",
                    source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents of a mix, each as often as it is taken, with the columns of ``documents``.

    Documents stay whole: the one on a source's cut is taken once more when at least half of
    it lies before the cut. Documents without an id are told apart by source and size.
    """
    def unnamed(name, source, size):
        return F.when(name.isNull(), F.xxhash64(source, size))

    name, key, count, copy = unused(documents, "_mixed", "_unnamed", "_times", "_copy")
    times = mix.groupBy(F.col("doc_id").alias(name),
                        unnamed(F.col("doc_id"), F.col("source"), F.col("size")).alias(key)).agg(
        F.max(F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0))
        .cast("int").alias(count)).where(F.col(count) > 0)
    own = unnamed(documents[id_col], documents[source_col].cast("string"), word_count(documents[text_col].cast("string")))
    taken = documents.join(times.hint("merge"), documents[id_col].eqNullSafe(times[name])
                           & own.eqNullSafe(times[key]))
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), count))).select(
        *[documents[c] for c in documents.columns])


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix every document at weights 5, 2 and 1 to one and a half times the corpus."""
    return mix_sources(read_table(spark, folder, "documents"), (5, 2, 1), 1.5)
