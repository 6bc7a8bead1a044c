"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lendscope.llm.tables import store


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for each node in links ``a``, ``b``.

    Alternates two rewirings until none changes a link: every node ties its larger neighbours,
    then its smaller ones, to the smallest node it knows. Links stay at most as many as before,
    so a node with very many neighbours does not multiply them.
    """
    def kept(rows: DataFrame) -> tuple[DataFrame, Row]:
        rows = store(rows.filter("node <> root").distinct(), "components")
        return rows, rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()

    tied, state = kept(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    while True:
        both = tied.unionByName(tied.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large, _ = kept(both.filter("root > node").join(least, "node")
                        .select(F.col("root").alias("node"), F.col("least").alias("root")))
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        before = state
        tied, state = kept(large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                           .unionByName(least.select("node", F.col("least").alias("root"))))
        if state == before:
            return tied
