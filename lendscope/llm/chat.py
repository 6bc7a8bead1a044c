"""Rendering logged conversations as training texts, each conversation once.

A chat service logs the whole conversation again after every turn. Such a log is a prefix of a
later one and would repeat its turns in the training data. Each turn gets a hash of all turns up
to it; a conversation whose last hash occurs inside a longer conversation is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import read, store

KEY = ["conv_id", "orphan"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts as empty, a 128-bit hash, and exact repeats left out.

    A turn without a conversation id is a conversation of its own; ``orphan`` then tells it apart.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn(
        "content", F.concat(F.hex(F.xxhash64(F.lit(1), "role", "text")),
                            F.hex(F.xxhash64(F.lit(2), "role", "text"))))
    alone = F.when(F.col("conv_id").isNull(), F.concat_ws(":", F.col("turn").cast("string"), "content"))
    return hashed.withColumn("orphan", alone)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no other one begins with: ``conv_id``, ``orphan``, ``n_turns``, ``logs``.

    Of equal conversations the one with the smallest id stays; ``logs`` says how many there were.
    Turns count in the order of ``turn``, ties in the order of role and content.
    """
    rows = turns.select(*KEY, "turn", "role", "content").distinct()
    order = Window.partitionBy(*KEY).orderBy("turn", "role", "content")
    place = rows.withColumn("place", F.row_number().over(order))
    # The place is part of each hash, so their xor depends on the order of the turns.
    upto = [F.expr(f"bit_xor(xxhash64({seed}, place, content))").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for seed in (3, 4)]
    last = F.lead("place").over(order).isNull()
    prefixes = store(place.select(*KEY, "place", upto[0].alias("a"), upto[1].alias("b"),
                                  last.alias("last")), "turn-prefixes")
    inner = prefixes.filter("not last").select("place", "a", "b").distinct()
    whole = (prefixes.filter("last").groupBy("place", "a", "b")
             .agg(F.min(F.struct(F.col("conv_id").isNull().alias("nameless"), *KEY)).alias("first"),
                  F.count(F.lit(1)).alias("logs")))
    return (whole.join(inner, ["place", "a", "b"], "left_anti")
            .select("first.conv_id", "first.orphan", F.col("place").alias("n_turns"), "logs"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: ``conv_id``, ``n_turns``, ``logs``, ``text``.

    Each turn reads ``<|role|>``, a line break, its text and ``<|end|>``; the opening ``<|`` inside
    a text is written ``< |``, so that no text can imitate a marker.
    """
    turns = numbered_turns(turns)
    kept = maximal_conversations(turns)
    same = [turns[c].eqNullSafe(kept[c]) for c in KEY]
    rows = turns.join(kept, same, "inner").select(
        kept["conv_id"], kept["orphan"], "n_turns", "logs",
        F.struct("turn", "role", "content", "text").alias("said"))
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    line = lambda t: F.concat(F.lit("<|"), safe(t["role"]), F.lit("|>\n"), safe(t["text"]), F.lit("<|end|>\n"))
    return (rows.groupBy(*KEY, "n_turns", "logs").agg(F.sort_array(F.collect_set("said")).alias("said"))
            .select("conv_id", F.col("n_turns").cast("long"), "logs",
                    F.array_join(F.transform("said", line), "").alias("text")))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return render_conversations(read(spark, data_dir, "conversations"))
