"""Scoring texts by a language model of words and subword pieces, learned from most of the corpus.

A word is either taken whole, as often as the corpus has it, or spelled from a tokenizer's pieces
in any way that gives it (see ``subword_lattice``). Each language has its own word frequencies, and
a text's probability is that under all of them together; its own language isn't given. As pieces
never reach across words, each distinct word of the corpus is scored once. The scores of common
words go to all executors; those of the many rare ones are joined to the texts that contain them.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.subword_lattice import Lattice
from lendscope.llm.tables import read, store

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Words that make up at least one in so many words of the corpus are common; so at most as many.
COMMON = 400_000
#: What each word's count gives up to words that are spelled from pieces.
DISCOUNT = 0.7
#: Languages with word frequencies of their own; all others share one more table.
LANGUAGES = 7


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(LOWER).split()


def key_of(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def named(prefix: str, groups: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(groups)]


def word_counts(docs: DataFrame, groups: int) -> DataFrame:
    """``word``, how often it was ``seen``, and how often in each group's texts not held out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            words = list(set().union(*counts))
            columns = [[own[word] for word in words] for own in counts]
            return pa.RecordBatch.from_arrays(
                [pa.array([word.decode() for word in words], pa.string()), pa.array(map(sum, zip(*columns)), pa.int64()),
                 *(pa.array(column, pa.int64()) for column in columns[:groups])], ["word", "seen", *learned])

        counts = [Counter() for _ in range(groups + 1)]  # the last one for held-out texts
        for batch in batches:
            for text, group in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[group].update(words_of(text.as_py()))
                if sum(map(len, counts)) > 500_000:
                    yield rows()
                    counts = [Counter() for _ in range(groups + 1)]
        yield rows()

    learned = named("learned", groups)
    place = F.when(F.col("held_out"), groups).otherwise(F.col("group")).cast("int")
    kinds = ", ".join(f"{c} long" for c in ("seen", *learned))
    return (docs.select("text", place.alias("place")).mapInArrow(count, f"word string, {kinds}")
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("seen", *learned)]))


def vocabulary(model_file: str) -> list[str]:
    """The pieces of a SentencePiece model that spell text."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def learn_scores(words: DataFrame, pieces: list[str], rounds: int = 2) -> np.ndarray:
    """Scores of the pieces by expectation maximisation over the distinct words in ``words``."""
    scores = Lattice(pieces).scores
    for _ in range(rounds):
        sent = words.sparkSession.sparkContext.broadcast((pieces, scores))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(*sent.value)
            total = np.zeros(len(lattice.scores))
            for batch in batches:
                total += lattice.expected(batch.column(0).to_pylist(), np.ones(batch.num_rows))
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["piece", "uses"])

        # At most one row per piece.
        found = (words.select("word").mapInArrow(expect, "piece long, uses double")
                 .groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas())
        uses = np.full(len(scores), 0.001)
        uses[found["piece"].to_numpy(np.int64)] += found["uses"].to_numpy(np.float64)
        uses[-1] /= 256
        scores = Lattice.normal(uses)
    return scores


def scored_words(words: DataFrame, pieces: list[str], scores: np.ndarray, tokens: list[int],
                 distinct: list[int]) -> DataFrame:
    """Add ``key`` (a hash of the word) and its log10 probability in each group.

    ``tokens`` and ``distinct`` are the groups' numbers of tokens and of different words.
    """
    groups = len(tokens)
    learned, own = named("learned", groups), named("score", groups)
    sent = words.sparkSession.sparkContext.broadcast((pieces, scores))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*sent.value)
        for batch in batches:
            names = batch.column(0).to_pylist()
            spelled = lattice.log_probability(names) / math.log(10)
            found, total = [], np.zeros(len(names), np.int64)
            for column, n, v in zip(batch.columns[2:], tokens, distinct):
                count = column.to_numpy()
                total += count
                # A group without words knows pieces only.
                whole = np.log10(np.maximum(count - DISCOUNT, 1e-300) / max(n, 1))
                found.append(np.logaddexp2(whole / math.log10(2), (spelled + math.log10(DISCOUNT * v / n if v else 1)) / math.log10(2)) * math.log10(2))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key_of(name.encode()) for name in names], pa.int64()), *batch.columns[:2], pa.array(total),
                 *map(pa.array, found)], ["key", "word", "seen", "learned", *own])

    kinds = ", ".join(f"{c} double" for c in own)
    return words.select("word", "seen", *learned).mapInArrow(
        judge, f"key long, word string, seen long, learned long, {kinds}")


def summed(docs: DataFrame, words: DataFrame, n_words: int, groups: int) -> DataFrame:
    """Per text the number of words and, over common words, the sums below; ``rare`` has the others.

    ``known`` counts learned words, ``base`` sums log10(learned + 0.5), the scores sum the log
    probabilities.
    """
    own = named("score", groups)
    common = words.filter(F.col("seen") * COMMON >= n_words).select("word", "learned", *own).toPandas()
    sent = docs.sparkSession.sparkContext.broadcast(
        (common["word"].tolist(), common["learned"].to_numpy(np.int64), common[own].to_numpy(np.float64).T))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, learned, scores = sent.value
        place = {word.encode(): i for i, word in enumerate(names)}
        values = np.vstack([learned > 0, np.log10(learned + 0.5), scores])
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part, rows = batch.slice(begin, 500), []
                for text in part.column(3):
                    words = words_of(text.as_py())
                    at = [place.get(word, -1) for word in words]
                    rare = [key_of(word) for word, i in zip(words, at) if i < 0]
                    at = np.array(at, np.int64)
                    rows.append((len(words), *values[:, at[at >= 0]].sum(1).tolist(), rare))
                n, known, *sums, rare = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(n, pa.int64()), pa.array(map(int, known), pa.int64()),
                     *(pa.array(x, pa.float64()) for x in sums), pa.array(rare, pa.list_(pa.int64()))],
                    ["row", "doc_id", "held_out", "n", "known", "base", *own, "rare"])

    kinds = ", ".join(f"{c} double" for c in ("base", *own))
    return docs.select("row", "doc_id", "held_out", "text").mapInArrow(
        total, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n long, "
               f"known long, {kinds}, rare array<long>")


def languages(docs: DataFrame, lang: Column) -> list[str]:
    """The most frequent languages of the documents, by number and name."""
    rows = (docs.select(lang.alias("lang")).filter("lang is not null").groupBy("lang").count()
            .orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect())
    return [row["lang"] for row in rows]


def score_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Score every document by a model learned from four fifths of them (by a hash of the id).

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    learning), ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts) and
    ``score`` (by the model). The column ``lang`` groups texts in learning; null counts as a
    language of its own. A null text is an empty one: the end alone. Rows without an id, or that
    repeat one, are scored like any others.
    """
    names = languages(docs, F.col("lang"))
    group = F.coalesce(*[F.when(F.col("lang") == name, i) for i, name in enumerate(names)], F.lit(len(names)))
    groups = len(names) + 1
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), group.alias("group"), held_out.alias("held_out"))
    words = store(word_counts(docs, groups), "word-counts")

    learned = named("learned", groups)
    per_group = dict(docs.filter("not held_out").groupBy("group").count().collect())
    ends = [per_group.get(i, 0) for i in range(groups)]
    seen, different, *counts = (x or 0 for x in words.agg(
        F.sum("seen"), F.count_if(sum(map(F.col, learned)) > 0), *[F.sum(c) for c in learned],
        *[F.count_if(F.col(c) > 0) for c in learned]).first())
    tokens = [n + end for n, end in zip(counts, ends)]
    pieces = vocabulary(model_file)
    scores = learn_scores(words.filter(sum(map(F.col, learned)) > 0), pieces)
    words = store(scored_words(words, pieces, scores, tokens, counts[groups:]), "word-scores")

    sums = store(summed(docs.withColumn("row", F.monotonically_increasing_id()), words, seen, groups), "text-sums")
    own = named("score", groups)
    rare = (sums.select("row", F.explode("rare").alias("key"))
            .join(words.filter(F.col("seen") * COMMON < seen).select("key", "learned", *own), "key")
            .groupBy("row").agg(F.count_if(F.col("learned") > 0).alias("more_known"),
                                F.sum(F.log10(F.col("learned") + 0.5)).alias("more_base"),
                                *[F.sum(c).alias(f"more_{c}") for c in own]))
    total = lambda c: F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))
    n_texts, n_tokens = sum(ends), F.col("n") + 1
    whole = math.log10(sum(tokens) + 0.5 * (different + (n_texts > 0) + 1))
    # Each group's share of the texts, times the probability of the words and the end in it.
    each = [total(c) + math.log10(end / n_texts * end / n) for c, end, n in zip(own, ends, tokens) if end] or [total(own[-1])]
    most = F.greatest(*each) if len(each) > 1 else each[0]
    return sums.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), (total("known") + int(n_texts > 0)).alias("n_known"),
        F.lit(sum(tokens)).cast("long").alias("train_tokens"),
        (total("base") + math.log10(n_texts + 0.5) - n_tokens * whole).alias("base_score"),
        (most + F.log10(sum(F.pow(F.lit(10.0), x - most) for x in each))).alias("score"))


def language_model_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return score_texts(read(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
