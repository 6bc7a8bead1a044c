"""Reading the text tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lendscope.session import work_path

#: Holds the ids of rows while ``doc_id`` numbers them.
OWN_ID = "__own_id"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write a result that several later steps read, and read it back.

    The files lie in the folder that ``spark.checkpoint.dir`` names, so a lost executor costs
    nothing that was already computed.
    """
    spark = df.sparkSession
    path = work_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame) -> DataFrame:
    """The columns ``doc_id`` and ``text`` alone, a null text as an empty one."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a whole number in ``doc_id`` that no other row has, in the order of the ids.

    The ids themselves serve if they are such numbers. Else the rows are stored with new ones: rows
    that repeat an id follow each other, and those without an id come last. ``named`` brings the
    ids back.
    """
    own = docs.withColumn(OWN_ID, F.col("doc_id"))
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
        if rows == ids:
            return own
    # The text's hash spreads rows without an id, or with a very common one, over all tasks.
    ordered = own.orderBy(F.col(OWN_ID).asc_nulls_last(), F.xxhash64("text"))
    return store(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-rows")


def named(rows: DataFrame) -> DataFrame:
    """Rows of ``numbered`` with the ids that they had before."""
    names = [name for name in rows.columns if name != OWN_ID]
    return rows.select(*[F.col(OWN_ID).alias(name) if name == "doc_id" else F.col(name) for name in names])


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows``, each with a ``doc_id`` of its own (see ``numbered``), without those in ``dropped``."""
    gone = dropped.select(F.col("doc_id").alias("__dropped_id")).distinct()
    return rows.join(gone, rows["doc_id"] == gone["__dropped_id"], "left_anti")
