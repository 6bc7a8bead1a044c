"""Policy corpus jobs: current versions, chunks, embeddings, retrieval, context and memos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import memos, text
from lendscope.plans import modeling
from lendscope.session import work_path
from lendscope.sources.tables import KEY, read_table


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.current_policies(read_table(spark, data_dir, "policy_documents"))


def current_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir).select("policy_code", "doc_id", "version", "title", "lang",
                                            "has_text", "sections")


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.chunk_documents(_current(spark, data_dir))


def embed_chunks(spark: SparkSession, data_dir: str, encoder: text.Encoder = text.hashing_encoder) -> DataFrame:
    return text.embed_chunks(chunk_documents(spark, data_dir), encoder)


def run_policy_ingest(spark: SparkSession, data_dir: str, out_dir: str,
                      encoder: text.Encoder = text.hashing_encoder) -> DataFrame:
    """Write the retrieval table; overwriting replaces every chunk of superseded versions."""
    current = _current(spark, data_dir)
    chunks = text.chunk_documents(current).join(current.select("doc_id", "policy_code"), "doc_id")
    table = encoder(chunks, "text").select("doc_id", "chunk_no", "policy_code", "text", "embedding")
    table.write.mode("overwrite").parquet(f"{out_dir}/chunks")
    return spark.read.parquet(f"{out_dir}/chunks")


def policy_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_policy_ingest(spark, data_dir, work_path(spark, "policy_ingest"))


def _retrieval_inputs(spark: SparkSession, data_dir: str):
    chunks = policy_ingest(spark, data_dir)
    queries = modeling.reason_query(spark, data_dir).select("query").distinct()
    return chunks, text.hashing_encoder(queries, "query")


def similarity_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks, queries = _retrieval_inputs(spark, data_dir)
    return text.nearest_chunks(queries, chunks, exact=True)


def similarity_topk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks, queries = _retrieval_inputs(spark, data_dir)
    return text.nearest_chunks(queries, chunks, exact=False)


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks, queries = _retrieval_inputs(spark, data_dir)
    hits = text.nearest_chunks(queries, chunks, exact=True)
    return text.assemble_context(hits, chunks, queries)


def decisions_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored applicant's decision with its drivers, retrieval query and policy context."""
    from lendscope.plans import portfolio
    decided = portfolio.portfolio_decisions(spark, data_dir)
    drivers = modeling.reason_codes(spark, data_dir)
    queries = modeling.reason_query_from(drivers)
    chunks = policy_ingest(spark, data_dir)
    qv = text.hashing_encoder(queries.select("query").distinct(), "query")
    ctx = text.assemble_context(text.nearest_chunks(qv, chunks), chunks, qv)
    return (decided.join(drivers, KEY, "left").join(queries, KEY, "left").join(ctx, "query", "left"))


def draft_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    d = memos.draft(decisions_with_context(spark, data_dir))
    return d.select(KEY, "verdict", "prompt", "memo")


def review_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    r = memos.review(memos.draft(decisions_with_context(spark, data_dir)))
    return r.select(KEY, "memo", "review", "passed")


def revise_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    r = memos.revise(decisions_with_context(spark, data_dir))
    return r.select(KEY, "memo", "review", "drafts", "status")


def judge_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    r = memos.revise(decisions_with_context(spark, data_dir))
    j = memos.judge(r)
    return j.select(KEY, "faithfulness", "context_precision", "answer_relevancy", "justification")
