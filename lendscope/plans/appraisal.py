"""End-to-end appraisal: decisions from the request stream with drivers, context and memos.

The stream decides every valid request; the decisions are then enriched in
batch with each applicant's top risk drivers, the policy context retrieved for
them, and a reviewed memo, and written as the decision log (one row per
request id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import memos, text
from lendscope.plans import modeling, policies
from lendscope.session import work_path
from lendscope.sources.tables import KEY
from lendscope.streaming import requests as rq


def _enrich(spark: SparkSession, data_dir: str, decisions: DataFrame, out_dir: str) -> DataFrame:
    drivers = modeling.reason_codes(spark, data_dir).withColumnRenamed(KEY, "client_id")
    queries = modeling.reason_query_from(drivers.withColumnRenamed("client_id", KEY)) \
        .withColumnRenamed(KEY, "client_id")
    chunks = policies.policy_ingest(spark, data_dir)
    qv = text.hashing_encoder(queries.select("query").distinct(), "query")
    ctx = text.assemble_context(text.nearest_chunks(qv, chunks), chunks, qv)
    staged = (decisions.join(drivers, "client_id", "left").join(queries, "client_id", "left")
              .join(ctx, "query", "left"))
    revised = memos.revise(staged)
    log = revised.select(
        "id", "request_id", "client_id", "timestamp", "credit_score", "verdict", "risk_level",
        "probability_of_default", "strategy_used", F.col("memo").alias("final_memo"),
        "top_risk_drivers", F.col("status").alias("memo_status"), "drafts")
    log.write.mode("overwrite").parquet(f"{out_dir}/decision_log_with_memos")
    return spark.read.parquet(f"{out_dir}/decision_log_with_memos")


def memo_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memos for every stream decision made from stored scores, attached to the log."""
    out_dir = work_path(spark, "memo_generation")
    out = rq.run_request_stream(spark, data_dir, out_dir)
    return _enrich(spark, data_dir, rq.log_view(out).drop("final_memo", "top_risk_drivers"), out_dir)


def appraise_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, look up, score with the champion model, decide, explain, retrieve, draft, log."""
    out_dir = work_path(spark, "appraise_stream")
    live = modeling.score_applicants(spark, data_dir)
    out = rq.run_request_stream(spark, data_dir, out_dir, scores=live)
    return _enrich(spark, data_dir, rq.log_view(out).drop("final_memo", "top_risk_drivers"), out_dir)
