"""Phrases whose words occur together more often than apart, from stripes of next-word counts.

Every word keys a stripe: an associative counter of the words that follow it, and of those that
follow these. Stripes are counted where the texts are read, and those of one word are merged entry
by entry. One merged stripe holds all that the ranking asks for: the counts of phrases, the totals of
their prefixes, and the largest extension of a prefix, which may subsume it. Stripes of very common
words are split by what follows, so no task gets a whole one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.exact_dedup import shrink
from lendscope.llm.tables import read, store
from lendscope.session import shuffle_partitions

#: Characters that end a piece become line feeds, tabs spaces, and A-Z lower case.
PLAIN = bytes(10 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Stands between two pieces; no word holds a full stop, semicolon or colon.
END = b"."
#: Words counted before their stripes are passed on; their numbers need 21 bits.
BLOCK = 1 << 20
#: Words with a larger share of all words than one in so many are common.
COMMON = 5_000


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text with ``END`` after each piece, about a million bytes at a time."""
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + BLOCK)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].translate(PLAIN).replace(b"\n", b" . ").split()
        start = stop
    yield [END]


def common_words(docs: DataFrame, capacity: int = COMMON) -> list[bytes]:
    """At most ``capacity`` words that make up large shares of all words, by Misra-Gries counts.

    They decide only how the work is dealt out, not what is counted.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(1):
                for words in words_of(text.as_py()):
                    counts.update(words)
                    if len(counts) > 20 * capacity:
                        counts = shrink(counts, capacity)
        counts = shrink(counts, capacity)
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "seen"])

    found = docs.mapInArrow(summarise, "word binary, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))
    return [bytes(r.word) for r in found.orderBy(F.desc("seen"), "word").limit(capacity).collect()]


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Block:
    """Words of one language, counted together.

    The last two words only show what follows those before them; ``tail`` starts the next block.
    """

    def __init__(self, tail: list[bytes]) -> None:
        self.numbers = Numbers({END: 0})
        self.ids: list[np.ndarray] = []
        self.tail: list[bytes] = []
        self.add(tail)

    def add(self, words: list[bytes]) -> None:
        self.ids.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.tail = (self.tail + words[-2:])[-2:]

    def rows(self, lang: str, common: frozenset[bytes], parts: int) -> pa.RecordBatch:
        """Stripes as texts: ``second third third:5;second third``, where 5 is a count above 1.

        The entry ``. .:7`` holds the count of the first word itself.
        """
        ids = np.concatenate(self.ids)
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        seen, counts = np.unique((first << 42 | second << 21 | third)[(first > 0) & (second > 0)], return_counts=True)
        alone = np.bincount(first, minlength=1)
        words = np.flatnonzero(alone[1:]) + 1
        seen, counts = np.append(words << 42, seen), np.append(alone[words], counts)
        first, second, third = seen >> 42, seen >> 21 & (1 << 21) - 1, seen & (1 << 21) - 1

        often = np.fromiter((word in common for word in self.numbers), bool, len(self.numbers))
        place = np.fromiter(map(zlib.crc32, self.numbers), np.int64, len(self.numbers))
        part = np.where(often[first], (place[second] + np.where(often[second], place[third] // 7, 0)) % parts, 0)
        group = first << 21 | part
        order = np.argsort(group, kind="stable")
        group, second, third, counts = group[order], second[order], third[order], counts[order]

        known = pa.array(self.numbers, pa.binary()).view(pa.string())
        items = known.take(pa.array(third))
        if (many := counts > 1).any():
            counted = pc.binary_join_element_wise(items.filter(pa.array(many)), pa.array(counts[many]).cast("string"), ":")
            items = pc.replace_with_mask(items, pa.array(many), counted)
        new_group = np.diff(group, prepend=-1) != 0
        entries = np.flatnonzero(new_group | (np.diff(second, prepend=-1) != 0))
        items = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(entries, len(group)), pa.int32()), items), " ")
        items = pc.binary_join_element_wise(known.take(pa.array(second[entries])), items, " ")
        starts = np.flatnonzero(new_group[entries])
        items = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(entries)), pa.int32()), items), ";")
        group = group[entries][starts]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(group), np.int8))),
             known.take(pa.array(group >> 21)), pa.array(group & (1 << 21) - 1, pa.int32()), items],
            ["lang", "first", "part", "stripe"])


def stripes(docs: DataFrame, common: list[bytes], parts: int) -> DataFrame:
    """Partial stripes of ``docs`` with ``lang`` and ``text`` (binary)."""
    common = frozenset(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, Block] = {}
        tails: dict[str, list[bytes]] = {}
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, block in blocks.items():
                yield block.rows(lang, common, parts)
                tails[lang] = block.tail

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for words in words_of(text.as_py()):
                    if held + len(words) > BLOCK:
                        yield from rows()
                        blocks, held = {}, 0
                    if lang not in blocks:
                        blocks[lang] = Block(tails.get(lang, []))
                    blocks[lang].add(words)
                    held += len(words)
        for lang in tails.keys() | blocks.keys():
            blocks.setdefault(lang, Block(tails.get(lang, []))).add([END, END])
        yield from rows()

    return docs.mapInArrow(count, "lang string, first string, part int, stripe string")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Words and phrases of two or three words that occur ``least`` times or more in a language.

    Returns ``lang``, ``first``, ``second``, ``third`` (null where the phrase is shorter) and
    ``seen``; a row without any word holds the number of all words of the language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    common, end = common_words(docs), F.lit(END.decode())
    key = ["lang", "first", "part"]
    entry = F.split("entry", " ")
    item = F.split("item", ":")
    # Equal entries of a stripe lie in one task, so merging them needs no new shuffle.
    merged = (stripes(docs, common, shuffle_partitions(docs.sparkSession)).repartition(*key)
              .select(*key, F.explode(F.split("stripe", ";")).alias("entry"))
              .select(*key, entry[0].alias("second"), F.explode(F.slice(entry, 2, F.size(entry))).alias("item"))
              .select(*key, "second", item[0].alias("third"), F.coalesce(F.get(item, 1).cast("long"), F.lit(1)).alias("seen"))
              .groupBy(*key, "second", "third").agg(F.sum("seen").alias("seen")))
    # Every entry adds to its prefix; frequent ones also stand for themselves.
    none = F.lit(None).cast("string")
    own = F.when((F.col("seen") >= least) & (F.col("third") != end), F.array(none, "third")).otherwise(F.array(none))
    summed = (merged.select(*key, F.nullif("second", end).alias("second"), "seen", F.explode(own).alias("third"))
              .groupBy(*key, "second", "third").agg(F.sum("seen").alias("seen")))
    # Rare single words still count towards the total; split prefixes are not complete yet.
    single, often = F.col("second").isNull(), F.col("seen") >= least
    named = F.when(single & often, F.array(none, "first")).when(single, F.array(none)).otherwise(F.array("first"))
    return (summed.filter(single | F.col("first").isin(*map(bytes.decode, common)) | often)
            .select("lang", F.explode(named).alias("first"), "second", "third", "seen")
            .groupBy("lang", "first", "second", "third").agg(F.sum("seen").alias("seen"))
            .filter((F.col("seen") >= least) | F.col("first").isNull()))


def strength(whole: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 whole^2 / (left right)), exact for counts below 10^14."""
    a, x, y = (c.cast("decimal(14,0)") for c in (whole, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), x * y)


def first_ranked(rows: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group with their ``rank``; a large group is first sifted in parts."""
    parts = shuffle_partitions(rows.sparkSession)
    rows = rows.withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    for keys in ([group, "__part"], [group]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= n)
    return rows.drop("__part")


def rank_phrases(docs: DataFrame, least: int = 10, subsumed_percent: int = 50, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language by how firmly they hold together.

    A phrase that occurs ``a`` times is cut where its parts, with ``l`` and ``r`` occurrences, make
    ``score`` = floor(1,000,000 a^2 / (l r)) smallest, at the first such place on ties. Phrases that
    occur less than ``least`` times do not count; nor do those inside a longer phrase with at least
    ``subsumed_percent`` per cent of their occurrences. Phrases never reach across punctuation or
    line ends. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. A null text is an empty one, a null language is ``und``; rows that
    repeat count each time, and other columns are ignored.
    """
    counts = store(phrase_counts(docs, least), "phrase-counts")

    def grams(size: int, **names: str) -> DataFrame:
        words = ["first", "second", "third"]
        there = [F.col(word).isNotNull() if i < size else F.col(word).isNull() for i, word in enumerate(words)]
        rows = counts
        for condition in there:
            rows = rows.filter(condition)
        return rows.select("lang", *[F.col(old).alias(new) for old, new in names.items()])

    pairs, triples = grams(2, first="first", second="second", seen="a"), grams(3, first="first", second="second", third="third", seen="a")
    inside = (triples.select("lang", "first", "second", "a")
              .unionByName(triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "a"))
              .groupBy("lang", "first", "second").agg(F.max("a").alias("longer")))
    two = (pairs.join(inside, ["lang", "first", "second"], "left")
           .filter(F.coalesce(100 * F.col("longer") < subsumed_percent * F.col("a"), F.lit(True)))
           .join(grams(1, first="first", seen="l"), ["lang", "first"])
           .join(grams(1, first="second", seen="r"), ["lang", "second"])
           .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r",
                   strength(F.col("a"), F.col("l"), F.col("r")).alias("score")))
    cuts = [F.struct(strength(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"),
                     F.col(left).alias("l"), F.col(right).alias("r")) for k, left, right in ((1, "l1", "r1"), (2, "l2", "r2"))]
    three = (triples.join(grams(2, first="first", second="second", seen="l2"), ["lang", "first", "second"])
             .join(grams(2, first="second", second="third", seen="r1"), ["lang", "second", "third"])
             .join(grams(1, first="first", seen="l1"), ["lang", "first"])
             .join(grams(1, first="third", seen="r2"), ["lang", "third"])
             .withColumn("cut", F.least(*cuts))
             .select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    best = first_ranked(two.unionByName(three), "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(grams(0, seen="n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_phrases(read(spark, data_dir, "documents"))
