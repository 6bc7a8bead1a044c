"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before kept and returns the same columns; the last one returns the
packed pieces. ``run`` writes every stage's result to the folder that ``spark.checkpoint.dir``
names, so a later stage never repeats an earlier one's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.exact_dedup import drop_exact_copies
from lendscope.llm.near_dedup import drop_near_copies
from lendscope.llm.packing import pack_documents
from lendscope.llm.repeated_passages import remove_repeats
from lendscope.llm.tables import read, store
from lendscope.llm.toxicity import drop_toxic


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(docs, read(spark, data_dir, "labels"))


def unique(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    return drop_exact_copies(docs)


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of the texts that an earlier document already has."""
    return remove_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the texts and place them in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", clean),
    ("exact copies", unique),
    ("near copies", distinct),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
