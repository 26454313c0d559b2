"""Intermediate tables in the shared checkpoint folder, and small column helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import fresh_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps re-read files that every executor can reach instead of
    repeating the work, also after an executor is lost. The write's shuffle files go with its end.
    Otherwise they stay until the driver collects garbage, and a job of many steps piles them up.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


def id_and_text(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just the identifier and the text, under names that no other column can clash with."""
    return documents.select(
        F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text")
    )


BATCH_BYTES = 4 << 20


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """``df.mapInArrow(function, schema)`` over batches of a few megabytes.

    Spark's own bound is 64 megabytes a batch. Whole texts reach that, and every task then holds
    several such batches in the JVM and in Python. The bound is a session setting and stays set.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The given names, each with as many leading underscores as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        out.append(name)
    return out


MASKS = 1 << 18  # 64-bit masks of the table that marks possible members: a few megabytes


def possible_members(rows: DataFrame, key: str, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be among ``members`` and those where it isn't.

    ``members`` has one column. Its hashed values are marked in a bit table of a fixed size,
    which is all that is broadcast, however many members there are. A join that only concerns
    the members then shuffles few other rows. With very many members the table fills up and
    keeps nothing back, and the join is as right as before.
    """
    def place(column):
        code = F.xxhash64(column)
        return F.pmod(code, F.lit(MASKS)), F.shiftrightunsigned(code, 58).cast("int")

    at, mask = unused(rows, "_at", "_mask")
    word, bit = place(F.col(members.columns[0]))
    one = F.lit(1).cast("long")
    table = members.select(word.alias(at), F.call_function("shiftleft", one, bit).alias(mask)) \
        .groupBy(at).agg(F.bit_or(mask).alias(mask))
    word, bit = place(F.col(key))
    marked = rows.withColumn(at, word).join(F.broadcast(table), at, "left")
    maybe = F.coalesce(F.getbit(mask, bit), F.lit(0)) == 1
    return marked.where(maybe).select(rows.columns), marked.where(~maybe).select(rows.columns)
