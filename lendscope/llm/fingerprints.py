"""Document fingerprints from closed syncmers, computed with DataFrame functions alone.

White space aside, a run of K characters begins at every character of a text. Those runs are anchors
whose smallest inner run of S characters (by hash) lies at an edge. As only the run itself decides,
the same passage has the same anchors in every text and place, with or without spaces in it. The
fingerprint is made of the smallest anchor hashes, so that two of them estimate how much two
texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import read, texts
from lendscope.session import shuffle_partitions

K, S = 16, 13
#: Anchors in a fingerprint; each takes eight hexadecimal digits.
KEPT = 64


def with_anchors(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the hashes of the closed syncmers of column ``text``: the KEPT smallest, ascending.

    A text of fewer than K characters has one anchor, the hash of them all; one without any has none.
    """
    def inner(i: Column) -> list[Column]:
        return [F.get("__inner", i + j) for j in range(K - S + 1)]

    solid, found = F.col("__solid"), F.col("__found")
    closed = lambda i: F.least(inner(i)[0], inner(i)[-1]) <= F.least(*inner(i)[1:-1])
    # The first and the last inner run cover the whole run of K characters.
    whole = lambda i: F.xxhash64(inner(i)[0], inner(i)[-1])
    short = F.when(solid != "", F.array(F.xxhash64(solid))).otherwise(F.array())
    # A lookahead takes up no characters, so the next run begins one character later.
    runs = F.regexp_extract_all(solid, F.lit(f"(?s)(?=(.{{{S}}}))"), F.lit(1))
    return (docs.withColumn("__solid", F.regexp_replace(text, r"\s+", ""))
            .withColumn("__inner", F.transform(runs, lambda x: F.xxhash64(x)))
            .withColumn("__found", F.when(F.size("__inner") <= K - S, short).otherwise(F.transform(
                F.filter(F.sequence(F.lit(0), F.size("__inner") - (K - S + 1)), closed), whole)))
            .withColumn(name, F.slice(F.array_sort(F.array_distinct(F.transform(
                found, lambda x: F.shiftrightunsigned(x, 32)))), 1, KEPT))
            .drop("__solid", "__inner", "__found"))


def as_text(anchors: str) -> Column:
    return F.array_join(F.transform(anchors, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """Estimated share of all anchors of two texts that both have: 0 to 1; two empty ones: 1."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(F.try_divide(both.cast("double"), F.size(union)))


def range_bounds(docs: DataFrame, ranges: int) -> tuple[list[int], int | None]:
    """Ids that cut the table into about ``ranges`` equal parts, and the first id of all."""
    cuts = F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)
    row = docs.agg(cuts.alias("cuts"), F.min(F.struct("doc_id")).alias("first")).first()
    first = row["first"]["doc_id"] if row["first"] else None
    return [x for x in sorted(set(row["cuts"] or [])) if x != first], first


def with_next(docs: DataFrame, columns: list[str], ranges: int) -> DataFrame:
    """Add ``next_<column>`` from the row with the next higher ``doc_id``; the last row gets the first.

    Rows are dealt by ranges of ids. The first row of each range also goes to the range before, so
    every row meets its successor in one shuffle. Nulls come first, and rows that repeat an id
    follow each other in the order of ``columns``.
    """
    cuts, first = range_bounds(docs, ranges)
    width = max(1, int(len(cuts) ** 0.5))
    blocks = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    if blocks:
        up_to = lambda values: F.size(F.filter(values, lambda x: x <= F.coalesce(F.col("doc_id"), F.lit(cuts[0] - 1))))
        block = up_to(F.array(*[F.lit(b[0]) for b in blocks])) - 1
        inside = F.get(F.array(*[F.array(*map(F.lit, b)) for b in blocks]), block)
        own = F.when(block < 0, 0).otherwise(block * width + up_to(inside))
        begins = F.array_contains(inside, F.col("doc_id")) & (block >= 0)
    else:
        own, begins = F.lit(0), F.lit(False)
    before = F.when(F.col("doc_id").eqNullSafe(F.lit(first)), len(cuts)).when(begins, own - 1)
    dealt = (docs.withColumn("range", F.array_compact(F.array(
        F.struct(own.alias("at"), F.lit(False).alias("copy")),
        F.when(before.isNotNull(), F.struct(before.alias("at"), F.lit(True).alias("copy"))))))
        .withColumn("range", F.explode("range")))
    order = Window.partitionBy("range.at").orderBy("range.copy", "doc_id", *columns)
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .filter("not range.copy").drop("range"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and a half-replaced edition of it.

    The edition replaces the last half of a text's characters (rounded down) by the first as many of
    the next document's. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the edition and to
    the next document. A null text is an empty one, with an empty fingerprint.
    """
    own = with_anchors(texts(docs), "text", "anchors")
    pairs = with_next(own, ["text", "anchors"], 4 * shuffle_partitions(docs.sparkSession))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    pairs = with_anchors(pairs.withColumn("edited", edited), "edited", "edited_anchors")
    return pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text("anchors").alias("fingerprint"), as_text("edited_anchors").alias("edited_fingerprint"),
        likeness("anchors", "edited_anchors").alias("near_edited"),
        likeness("anchors", "next_anchors").alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprint_documents(read(spark, data_dir, "documents"))
