"""The appraisal request stream: validation, de-duplication, decisions, log and counters.

Requests are read with Structured Streaming (declared schema, file source) and answered batch by
batch. A request may arrive several times, and files may be read in any order, so a batch cannot know
whether it holds a request's first arrival. It therefore answers the earliest arrival it has, and the
answer to an earlier one, whenever that is read, corrects it: every view takes, for each request id,
the answer with the earliest arrival. So the views equal a batch run over the whole table, no batch
reads what others wrote, and no state grows with the number of requests.

Every batch writes ``<out>/<name>/batch=<id>`` with overwrite, so one that is repeated after a
failure writes the same folder again.

Payload JSON is parsed with ``try_parse_json`` into a VARIANT, so JSON types (integer, number,
string, object) are checked exactly without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import decisions as dec
from lendscope.sources.tables import KEY, declared_schema, table_path

# The twenty application fields a request payload carries.
REQUEST_FEATURES = ["CODE_GENDER", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY",
                    "AMT_GOODS_PRICE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
                    "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE",
                    "ORGANIZATION_TYPE", "DAYS_BIRTH", "DAYS_EMPLOYED", "EXT_SOURCE_1",
                    "EXT_SOURCE_2", "EXT_SOURCE_3", "REGION_RATING_CLIENT_W_CITY",
                    "CNT_CHILDREN", "FLAG_OWN_CAR", "OWN_CAR_AGE"]
# Payload fields that must be JSON numbers when present and not null.
NUMERIC_REQUEST_FIELDS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
                          "DAYS_BIRTH", "DAYS_EMPLOYED", "EXT_SOURCE_1", "EXT_SOURCE_2",
                          "EXT_SOURCE_3", "REGION_RATING_CLIENT_W_CITY", "CNT_CHILDREN",
                          "OWN_CAR_AGE"]
STRING_REQUEST_FIELDS = [f for f in REQUEST_FEATURES if f not in NUMERIC_REQUEST_FIELDS]

# Upper bounds (seconds) of the latency histogram buckets.
LATENCY_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


# ---------------------------------------------------------------- payload rules

def is_number(t: Column) -> Column:
    return t.isin(_INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | t.startswith("DECIMAL")


def with_payload(df: DataFrame) -> DataFrame:
    """Add the parsed payload ``_v`` (VARIANT, null when the text is not JSON)."""
    return df.withColumn("_v", F.try_parse_json(F.col("payload")))


def payload_id(v: Column) -> Column:
    """The payload's SK_ID_CURR when it is a JSON integer that fits a long."""
    t = F.schema_of_variant(F.variant_get(v, "$.SK_ID_CURR", "variant"))
    raw = F.get_json_object(F.col("payload"), "$.SK_ID_CURR")
    integral = t.isin(_INTEGER_TYPES) | (t.startswith("DECIMAL") & raw.rlike(r"^-?[0-9]+$"))
    return F.when(integral, F.try_variant_get(v, "$.SK_ID_CURR", "long"))


def rejection_reason(v: Column, row_id: Column) -> Column:
    """First failing check of the request contract (null when the request is valid)."""
    top = F.schema_of_variant(v)
    pid = payload_id(v)
    feats = F.schema_of_variant(F.variant_get(v, "$.features", "variant"))
    bad_type = F.lit(False)
    for f in NUMERIC_REQUEST_FIELDS:
        t = F.schema_of_variant(F.variant_get(v, f"$.features.{f}", "variant"))
        bad_type = bad_type | (t.isNotNull() & (t != "VOID") & ~is_number(t))
    income = F.try_variant_get(v, "$.features.AMT_INCOME_TOTAL", "double")
    return (F.when(v.isNull() | ~F.coalesce(top.startswith("OBJECT"), F.lit(False)), "malformed_json")
            .when(pid.isNull() & row_id.isNull(), "missing_id")
            .when(pid.isNotNull() & row_id.isNotNull() & (pid != row_id), "id_mismatch")
            .when(~F.coalesce(feats.startswith("OBJECT"), F.lit(False)), "missing_features")
            .when(bad_type, "bad_type")
            .when(income < 0, "negative_income"))


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest-received row (copies there are identical)."""
    cols = [c for c in requests.columns if c != "request_id"]
    return (requests.groupBy("request_id")
            .agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_r"))
            .select("request_id", "_r.*"))


def validate(first: DataFrame) -> DataFrame:
    """``first`` plus resolved ``client_id``, ``valid`` and ``reason``."""
    staged = with_payload(first)
    v = F.col("_v")
    resolved = F.coalesce(payload_id(v), F.col(KEY))
    reason = rejection_reason(v, F.col(KEY))
    return staged.withColumns({"client_id": resolved, "reason": reason}).withColumn(
        "valid", F.col("reason").isNull())


def request_features(validated: DataFrame) -> DataFrame:
    """The twenty payload features as typed columns (absent or JSON null is null)."""
    v = F.col("_v")
    cols = []
    for f in REQUEST_FEATURES:
        kind = "double" if f in NUMERIC_REQUEST_FIELDS else "string"
        cols.append(F.try_variant_get(v, f"$.features.{f}", kind).alias(f))
    return validated.select("request_id", "client_id", *cols)


DECIDED = ["credit_score", "strategy_used", "verdict", "risk_level"]


def answer(first: DataFrame, known_ids: DataFrame, scores: DataFrame) -> DataFrame:
    """One answer per request in ``first``: ``outcome`` is ``decided``, ``undecided`` or ``rejected``.

    ``reason`` says why a request has no decision. Known ids and scores form one lookup row per
    applicant, so each request meets one join; a client sending a large share of requests is a
    skewed partition that adaptive execution splits.
    """
    lookup = (known_ids.select(F.col(KEY).alias("client_id"), F.lit(True).alias("_known"))
              .join(scores.select(F.col(KEY).alias("client_id"), "p"), "client_id", "left"))
    checked = validate(first).drop("_v")
    looked = dec.decide(checked.join(lookup, "client_id", "left"), key="client_id")
    reason = (F.when(~F.col("valid"), F.col("reason")).when(F.col("_known").isNull(), "unknown_client")
              .when(F.col("p").isNull(), "no_score"))
    decided = reason.isNull()
    return looked.select(
        "request_id", KEY, "client_id", "received_at", "event_time", "payload",
        F.when(~F.col("valid"), "rejected").when(decided, "decided").otherwise("undecided").alias("outcome"),
        reason.alias("reason"), F.when(decided, F.col("p")).alias("probability_of_default"),
        *[F.when(decided, F.col(name)).alias(name) for name in DECIDED])


# ---------------------------------------------------------------- stream runner

class BatchFolders:
    """Per-batch output folders under one run folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def read(self, name: str, schema: str) -> DataFrame:
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")


def request_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The request table read as a stream with its declared schema."""
    path = table_path(data_dir, "appraisal_requests")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(declared_schema("appraisal_requests"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))


def process_batch(out: BatchFolders, known_ids: DataFrame, scores: DataFrame,
                  batch: DataFrame, batch_id: int) -> None:
    """Write the arrivals of one micro-batch, and its answers in a folder per outcome."""
    batch = batch.persist()
    try:
        out.write(batch.groupBy("request_id", "received_at").agg(
            F.count(F.lit(1)).alias("copies"), F.min("event_time").alias("event_time"),
            F.min("completed_at").alias("completed_at")), "arrivals", batch_id)
        answers = answer(first_arrivals(batch), known_ids, scores)
        answers.write.mode("overwrite").partitionBy("outcome").parquet(out.path("answers", batch_id))
    finally:
        batch.unpersist()


def live_lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Static sides of the stream-static joins: known applicant ids and live scores."""
    from lendscope.sources.tables import read_table
    known = read_table(spark, data_dir, "application").select(KEY).distinct()
    scores = dec.latest_scores(read_table(spark, data_dir, "score_snapshots"))
    return known, scores


def run_request_stream(spark: SparkSession, data_dir: str, out_dir: str,
                       checkpoint: str | None = None, scores: DataFrame | None = None,
                       files_per_trigger: int | None = None) -> BatchFolders:
    """Process every available request (``availableNow``) and return the output folders.

    ``scores`` (``SK_ID_CURR, p``) replaces the stored live-model scores, for example with scores
    from a freshly trained model. With another ``checkpoint`` the whole stream is replayed, which
    changes no answer.
    """
    out = BatchFolders(spark, out_dir)
    known, stored = live_lookups(spark, data_dir)
    scores = stored if scores is None else scores
    handler: Callable[[DataFrame, int], None] = (
        lambda b, i: process_batch(out, known, scores, b, i))
    query = (request_stream(spark, data_dir, files_per_trigger).writeStream
             .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).foreachBatch(handler).start())
    query.awaitTermination()
    return out


# ---------------------------------------------------------------- final views

ANSWERS = (f"request_id string, {KEY} long, client_id long, received_at timestamp, event_time timestamp, payload string, "
           "reason string, probability_of_default double, credit_score int, strategy_used string, verdict string, "
           "risk_level string, batch int, outcome string")
ARRIVALS = "request_id string, received_at timestamp, copies long, event_time timestamp, completed_at timestamp, batch int"


def answers_view(out: BatchFolders) -> DataFrame:
    """The valid answer to each request: that to its earliest arrival (equal arrivals are copies)."""
    answers = out.read("answers", ANSWERS).drop("payload", "batch")
    columns = [name for name in answers.columns if name != "request_id"]
    return answers.groupBy("request_id").agg(
        F.min_by(F.struct(*columns), "received_at").alias("a")).select("request_id", "a.*")


def arrivals_view(out: BatchFolders) -> DataFrame:
    """Every arrival of each request once; ``copies`` counts its re-deliveries too."""
    return out.read("arrivals", ARRIVALS).groupBy("request_id", "received_at").agg(
        F.sum("copies").alias("copies"), F.min("event_time").alias("event_time"),
        F.min("completed_at").alias("completed_at"))


def validated_view(out: BatchFolders) -> DataFrame:
    valid = F.col("outcome") != "rejected"
    return answers_view(out).select("request_id", F.col("client_id").alias(KEY), "received_at", valid.alias("valid"),
                                    F.when(~valid, F.col("reason")).alias("reason"))


def dedup_view(out: BatchFolders) -> DataFrame:
    return arrivals_view(out).groupBy("request_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("arrivals"),
        F.sum("copies").alias("copies"),
        F.min_by("event_time", "received_at").alias("_sent")).select(
        "request_id", "first_received_at", "last_received_at", "arrivals", "copies",
        ((F.unix_micros("first_received_at") - F.unix_micros("_sent")) / 1e6).alias("lag_seconds"))


def _decided(out: BatchFolders) -> DataFrame:
    return answers_view(out).where("outcome = 'decided'").withColumnRenamed("received_at", "timestamp")


def decisions_view(out: BatchFolders) -> DataFrame:
    return _decided(out).select(
        "request_id", "client_id", "timestamp", "probability_of_default", "credit_score",
        "strategy_used", "verdict", "risk_level")


def log_view(out: BatchFolders) -> DataFrame:
    """The decision log: one row per request, with an ``id`` that depends on the request alone."""
    return _decided(out).select(
        F.xxhash64("request_id").alias("id"), "request_id", "client_id", "timestamp", "credit_score", "verdict",
        "risk_level", "probability_of_default", "strategy_used",
        F.lit(None).cast("string").alias("final_memo"),
        F.lit(None).cast("array<struct<feature:string,shap_impact:double>>").alias("top_risk_drivers"))


def counters_view(out: BatchFolders) -> DataFrame:
    return _decided(out).groupBy("strategy_used", "verdict").agg(F.count(F.lit(1)).alias("decisions"))


def hourly_view(out: BatchFolders) -> DataFrame:
    """Decisions per hour in which the request's first arrival was sent, however late it came."""
    hour = F.window(F.col("event_time"), "1 hour")["start"]
    return _decided(out).groupBy(hour.alias("window_start"), "strategy_used", "verdict").agg(
        F.count(F.lit(1)).alias("decisions"))


def latency_view(out: BatchFolders) -> DataFrame:
    seconds = (F.unix_micros("completed_at") - F.unix_micros("received_at")) / 1e6
    timed = arrivals_view(out).where("completed_at is not null").select(seconds.alias("d"))
    sums = timed.agg(*[F.count_if(F.col("d") <= b).alias(f"le_{i}") for i, b in enumerate(LATENCY_BUCKETS)],
                     F.coalesce(F.sum("d"), F.lit(0.0)).alias("sum_seconds"),
                     F.count(F.lit(1)).alias("observations"))
    labels = [_bound_label(b) for b in LATENCY_BUCKETS] + ["+Inf"]
    entries = [F.struct(F.lit(lbl).alias("le"),
                        (F.col(f"le_{i}") if i < len(LATENCY_BUCKETS) else F.col("observations"))
                        .cast("long").alias("bucket_count"))
               for i, lbl in enumerate(labels)]
    return sums.select(F.explode(F.array(*entries)).alias("e"), "sum_seconds", "observations").select(
        "e.le", "e.bucket_count", "sum_seconds", "observations")


def _bound_label(b: float) -> str:
    return str(int(b)) if float(b).is_integer() else repr(b)
