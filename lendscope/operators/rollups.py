"""Bottom-up roll-ups of the loan history, one level of the hierarchy at a time.

Each roll-up aggregates a detail table to its parent key in one ``groupBy``.
Partial (map-side) aggregation keeps a hot parent key, such as one revolving
loan holding a large share of instalment rows, down to one row per input
partition before the shuffle. Where exact repeat rows must count once, the
de-duplication hashes on every column, so the rows of a hot key still spread
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sum0(c: Column) -> Column:
    """Sum that is 0.0 when every value is null (the pandas convention)."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def rollup_with_shares(df: DataFrame, key: str, categories: list[str], numeric: list[tuple[str, str, str]],
                       share_names: list[str]) -> DataFrame:
    """One scan: numeric summaries and per-category row shares per ``key``.

    Level one aggregates per ``(key, categories...)`` with decomposable partial
    results (min, max, sum, non-null count, rows), map-side combined; level two
    merges them per key and builds each share map from the per-combination row
    counts, a list bounded by the category vocabularies. ``numeric`` holds
    ``(output, function, column)`` with function one of min, max, sum0, mean, rows.
    """
    parts: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for out, fn, col in numeric:
        if fn == "min":
            parts.append(F.min(col).alias(f"_p_{out}"))
        elif fn == "max":
            parts.append(F.max(col).alias(f"_p_{out}"))
        elif fn in ("sum0", "mean"):
            parts += [F.sum(col).alias(f"_s_{out}"), F.count(col).alias(f"_c_{out}")]
    level1 = df.groupBy(key, *categories).agg(*parts)
    merges: list[Column] = [F.sum("_rows").alias("_rows"),
                            F.collect_list(F.struct(*[F.col(c) for c in categories], F.col("_rows"))).alias("_e")]
    for out, fn, col in numeric:
        if fn == "min":
            merges.append(F.min(f"_p_{out}").alias(out))
        elif fn == "max":
            merges.append(F.max(f"_p_{out}").alias(out))
        elif fn in ("sum0", "mean"):
            merges += [F.sum(f"_s_{out}").alias(f"_s_{out}"), F.sum(f"_c_{out}").alias(f"_c_{out}")]
    level2 = level1.groupBy(key).agg(*merges)
    outs: list[Column] = [F.col(key)]
    for out, fn, col in numeric:
        if fn in ("min", "max"):
            outs.append(F.col(out))
        elif fn == "sum0":
            outs.append(F.coalesce(F.col(f"_s_{out}").cast("double"), F.lit(0.0)).alias(out))
        elif fn == "mean":
            outs.append(F.when(F.col(f"_c_{out}") > 0, F.col(f"_s_{out}") / F.col(f"_c_{out}")).alias(out))
        elif fn == "rows":
            outs.append(F.col("_rows").alias(out))
    for cat, name in zip(categories, share_names):
        present = F.filter("_e", lambda e: e[cat].isNotNull())
        values = F.array_distinct(F.transform(present, lambda e: e[cat]))
        shares = F.transform(values, lambda v: F.aggregate(
            F.filter(present, lambda e: e[cat] == v), F.lit(0).cast("long"),
            lambda acc, e: acc + e["_rows"]).cast("double") / F.col("_rows"))
        outs.append(F.map_from_arrays(values, shares).alias(name))
    return level2.select(*outs)


def history_span(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau credit: number of months, latest and oldest month offset."""
    bb = bureau_balance.dropDuplicates()
    return bb.groupBy("SK_ID_BUREAU").agg(
        F.count("MONTHS_BALANCE").alias("bb_MONTHS_COUNT"),
        F.max("MONTHS_BALANCE").alias("bb_MONTHS_MAX"),
        F.min("MONTHS_BALANCE").alias("bb_MONTHS_MIN"))


def status_counts(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau credit and arrears status: months spent in it."""
    bb = bureau_balance.dropDuplicates().where(F.col("STATUS").isNotNull())
    return bb.groupBy("SK_ID_BUREAU", "STATUS").agg(F.count(F.lit(1)).alias("months"))


def credit_months(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau credit: its span of months, and ``status_months``, the months in each status.

    Exact repeat rows count once. A status is a key of the map, so new statuses need no new column.
    """
    by_status = (bureau_balance.select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS").distinct()
                 .groupBy("SK_ID_BUREAU", "STATUS").agg(
                     F.count(F.lit(1)).alias("months"), F.min("MONTHS_BALANCE").alias("oldest_month"),
                     F.max("MONTHS_BALANCE").alias("latest_month")))
    return by_status.groupBy("SK_ID_BUREAU").agg(
        F.min("oldest_month").alias("oldest_month"), F.max("latest_month").alias("latest_month"),
        _as_map("STATUS", "months").alias("status_months"))


def _as_map(key: str, value: str) -> Column:
    """The grouped rows as one map; rows with a null key are left out."""
    return F.map_from_entries(F.sort_array(F.collect_list(F.when(F.col(key).isNotNull(), F.struct(key, value)))))


#: Statuses of a month in arrears, by how late the payment was.
ARREARS = ["1", "2", "3", "4", "5"]


def monthly_bureau_history(applicants: DataFrame, bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Per applicant: credits, months on record, months per status and the share in arrears.

    The maps of an applicant's credits are added key by key. Months of credits that ``bureau`` lacks,
    and credits of absent applicants, are left out. Applicants without months get an empty map and
    null for the months' bounds and ``arrears_share``, which leaves out months of unknown status.
    """
    credits = bureau.select("SK_ID_CURR", "SK_ID_BUREAU").distinct().join(
        credit_months(bureau_balance), "SK_ID_BUREAU", "left")
    # One row per status of a credit; the first one stands for the credit itself.
    entries = credits.select("SK_ID_CURR", "oldest_month", "latest_month",
                             F.posexplode_outer("status_months").alias("position", "status", "entry_months"))
    first = F.coalesce(F.col("position"), F.lit(0)) == 0
    by_status = entries.groupBy("SK_ID_CURR", "status").agg(
        F.count_if(first).alias("credits"), F.count_if(F.col("position") == 0).alias("credits_with_months"),
        F.sum("entry_months").alias("entry_months"), F.min("oldest_month").alias("oldest_month"),
        F.max("latest_month").alias("latest_month"))
    known, late = F.col("status") != "X", F.col("status").isin(ARREARS)
    summed = by_status.groupBy("SK_ID_CURR").agg(
        F.sum("credits").alias("credits"), F.sum("credits_with_months").alias("credits_with_months"),
        F.sum("entry_months").alias("months"), F.min("oldest_month").alias("oldest_month"),
        F.max("latest_month").alias("latest_month"), _as_map("status", "entry_months").alias("status_months"),
        F.try_divide(F.coalesce(F.sum(F.when(late, F.col("entry_months"))), F.lit(0)),
                     F.sum(F.when(known, F.col("entry_months")))).alias("arrears_share"))
    none = F.create_map().cast("map<string,bigint>")
    return applicants.select("SK_ID_CURR").distinct().join(summed, "SK_ID_CURR", "left").select(
        "SK_ID_CURR", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("credits", "credits_with_months", "months")],
        "oldest_month", "latest_month", F.coalesce("status_months", none).alias("status_months"), "arrears_share")


#: Numeric columns of the monthly bureau history in the master table.
MONTHLY_NUMERIC = {"BB_CREDITS": "credits_with_months", "BB_MONTHS": "months", "BB_OLDEST_MONTH": "oldest_month",
                   "BB_LATEST_MONTH": "latest_month", "BB_ARREARS_SHARE": "arrears_share"}


def monthly_features(applicants: DataFrame, bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """The numeric columns of ``monthly_bureau_history`` under the names of the master table."""
    history = monthly_bureau_history(applicants, bureau, bureau_balance)
    return history.select("SK_ID_CURR", "status_months", *[F.col(old).cast("double").alias(new) for new, old in MONTHLY_NUMERIC.items()])


def arrears_roll_rates(bureau_balance: DataFrame) -> DataFrame:
    """How often credits go from one status to another between neighbouring months.

    A gap in a credit's months gives no transition, and neither do exact repeat rows. ``rate`` is the
    share of all transitions from ``from_status``.
    """
    months = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE", "STATUS")
    moves = bureau_balance.select(
        F.lag("STATUS").over(months).alias("from_status"), F.col("STATUS").alias("to_status"),
        (F.col("MONTHS_BALANCE") - F.lag("MONTHS_BALANCE").over(months)).alias("step")).where("step = 1")
    counts = moves.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    every = F.sum("transitions").over(Window.partitionBy("from_status"))
    return counts.withColumn("rate", F.col("transitions") / every)


BUREAU_NUMERIC = ["DAYS_CREDIT_MIN", "DAYS_CREDIT_MAX", "DAYS_CREDIT_MEAN",
                  "AMT_CREDIT_SUM_SUM", "AMT_CREDIT_SUM_MEAN", "AMT_CREDIT_SUM_MAX",
                  "AMT_CREDIT_SUM_DEBT_SUM", "AMT_CREDIT_SUM_DEBT_MEAN", "AMT_CREDIT_SUM_DEBT_MAX"]


def bureau_rollup(bureau: DataFrame) -> DataFrame:
    """Per applicant: credit ages, amounts and debts, and status and type shares (one scan)."""
    return rollup_with_shares(bureau, "SK_ID_CURR", ["CREDIT_ACTIVE", "CREDIT_TYPE"], [
        ("DAYS_CREDIT_MIN", "min", "DAYS_CREDIT"), ("DAYS_CREDIT_MAX", "max", "DAYS_CREDIT"),
        ("DAYS_CREDIT_MEAN", "mean", "DAYS_CREDIT"),
        ("AMT_CREDIT_SUM_SUM", "sum0", "AMT_CREDIT_SUM"), ("AMT_CREDIT_SUM_MEAN", "mean", "AMT_CREDIT_SUM"),
        ("AMT_CREDIT_SUM_MAX", "max", "AMT_CREDIT_SUM"),
        ("AMT_CREDIT_SUM_DEBT_SUM", "sum0", "AMT_CREDIT_SUM_DEBT"),
        ("AMT_CREDIT_SUM_DEBT_MEAN", "mean", "AMT_CREDIT_SUM_DEBT"),
        ("AMT_CREDIT_SUM_DEBT_MAX", "max", "AMT_CREDIT_SUM_DEBT")], ["active_share", "type_share"])


INSTALLMENT_COLUMNS = ["INST_DAYS_DIFF_MAX", "INST_DAYS_DIFF_MEAN", "INST_DAYS_DIFF_SUM",
                       "INST_AMT_DIFF_MAX", "INST_AMT_DIFF_MEAN", "INST_AMT_DIFF_SUM",
                       "AMT_INSTALMENT_MAX", "AMT_INSTALMENT_MEAN", "AMT_INSTALMENT_SUM",
                       "AMT_PAYMENT_MIN", "AMT_PAYMENT_MAX", "AMT_PAYMENT_MEAN", "AMT_PAYMENT_SUM"]


def payment_gaps(installments: DataFrame) -> DataFrame:
    """Per payment row: days paid late and amount short (null if an operand is)."""
    return installments.select(
        "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
        (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("days_late"),
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("amount_short"))


def installment_rollup(installments: DataFrame) -> DataFrame:
    """Per previous loan: lateness, shortfall, instalment and payment amounts."""
    rows = installments.dropDuplicates().select(
        "SK_ID_PREV", "AMT_INSTALMENT", "AMT_PAYMENT",
        (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("dd"),
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("ad"))
    return rows.groupBy("SK_ID_PREV").agg(
        F.max("dd").alias("INST_DAYS_DIFF_MAX"), F.avg("dd").alias("INST_DAYS_DIFF_MEAN"),
        _sum0(F.col("dd")).alias("INST_DAYS_DIFF_SUM"),
        F.max("ad").alias("INST_AMT_DIFF_MAX"), F.avg("ad").alias("INST_AMT_DIFF_MEAN"),
        _sum0(F.col("ad")).alias("INST_AMT_DIFF_SUM"),
        F.max("AMT_INSTALMENT").alias("AMT_INSTALMENT_MAX"),
        F.avg("AMT_INSTALMENT").alias("AMT_INSTALMENT_MEAN"),
        _sum0(F.col("AMT_INSTALMENT")).alias("AMT_INSTALMENT_SUM"),
        F.min("AMT_PAYMENT").alias("AMT_PAYMENT_MIN"), F.max("AMT_PAYMENT").alias("AMT_PAYMENT_MAX"),
        F.avg("AMT_PAYMENT").alias("AMT_PAYMENT_MEAN"),
        _sum0(F.col("AMT_PAYMENT")).alias("AMT_PAYMENT_SUM"))


POS_COLUMNS = ["MONTHS_BALANCE_MAX", "MONTHS_BALANCE_MEAN", "MONTHS_BALANCE_SIZE",
               "SK_DPD_MAX", "SK_DPD_MEAN", "SK_DPD_DEF_MAX", "SK_DPD_DEF_MEAN"]


def pos_rollup(pos_cash: DataFrame) -> DataFrame:
    """Per cash or consumer loan: history length, days past due, status shares."""
    return rollup_with_shares(pos_cash.dropDuplicates(), "SK_ID_PREV", ["NAME_CONTRACT_STATUS"], [
        ("MONTHS_BALANCE_MAX", "max", "MONTHS_BALANCE"), ("MONTHS_BALANCE_MEAN", "mean", "MONTHS_BALANCE"),
        ("MONTHS_BALANCE_SIZE", "rows", ""),
        ("SK_DPD_MAX", "max", "SK_DPD"), ("SK_DPD_MEAN", "mean", "SK_DPD"),
        ("SK_DPD_DEF_MAX", "max", "SK_DPD_DEF"), ("SK_DPD_DEF_MEAN", "mean", "SK_DPD_DEF")], ["status_share"])


CARD_COLUMNS = ["AMT_BALANCE_MAX", "AMT_BALANCE_MEAN", "AMT_BALANCE_SUM",
                "AMT_CREDIT_LIMIT_ACTUAL_MAX", "AMT_CREDIT_LIMIT_ACTUAL_MEAN",
                "SK_DPD_MAX", "SK_DPD_MEAN"]


def card_rollup(card: DataFrame) -> DataFrame:
    """Per revolving loan: balances, limits, days past due and status shares."""
    return rollup_with_shares(card, "SK_ID_PREV", ["NAME_CONTRACT_STATUS"], [
        ("AMT_BALANCE_MAX", "max", "AMT_BALANCE"), ("AMT_BALANCE_MEAN", "mean", "AMT_BALANCE"),
        ("AMT_BALANCE_SUM", "sum0", "AMT_BALANCE"),
        ("AMT_CREDIT_LIMIT_ACTUAL_MAX", "max", "AMT_CREDIT_LIMIT_ACTUAL"),
        ("AMT_CREDIT_LIMIT_ACTUAL_MEAN", "mean", "AMT_CREDIT_LIMIT_ACTUAL"),
        ("SK_DPD_MAX", "max", "SK_DPD"), ("SK_DPD_MEAN", "mean", "SK_DPD")], ["status_share"])


def vintage_curves(previous: DataFrame, pos_cash: DataFrame, card: DataFrame, late_days: int = 30) -> DataFrame:
    """Share of each year's loans that have ever been ``late_days`` past due, by month of age.

    A loan is at risk from its first to its last monthly snapshot, gaps included, until it turns late.
    ``late_share`` multiplies the shares that stay on time from month to month, so loans that are
    observed for a shorter time count for as long as they are seen. ``vintage`` is the number of full
    years between the loan and the application.
    """
    columns = ["SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD"]
    # One row per loan and month, however many rows a hot loan has.
    snapshots = (pos_cash.select(columns).unionByName(card.select(columns)).groupBy("SK_ID_PREV", "MONTHS_BALANCE")
                 .agg(F.coalesce(F.max(F.col("SK_DPD") >= late_days), F.lit(False)).alias("late")))
    loans = previous.where("DAYS_DECISION is not null").select(
        "SK_ID_PREV", F.floor(-F.col("DAYS_DECISION") / 365.25).cast("int").alias("vintage"),
        F.floor(F.col("DAYS_DECISION") / 30.4375).alias("start")).distinct()
    months = snapshots.join(loans, "SK_ID_PREV").withColumn(
        "month", (F.col("MONTHS_BALANCE") - F.col("start")).cast("int")).where("month >= 0")
    spans = months.groupBy("SK_ID_PREV", "vintage").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.min(F.when(F.col("late"), F.col("month"))).alias("turned"))
    counts = (spans.select("vintage", "turned", F.explode(F.sequence("first", F.coalesce("turned", "last"))).alias("month"))
              .groupBy("vintage", "month").agg(F.count(F.lit(1)).alias("at_risk"),
                                               F.count_if(F.col("month") == F.col("turned")).alias("turned_late")))
    so_far = Window.partitionBy("vintage").orderBy("month")  # one row per month of age
    return counts.withColumn("late_share", 1 - F.product(1 - F.col("turned_late") / F.col("at_risk")).over(so_far))


# Previous-application columns summarised by min, max and mean.
PREVIOUS_FULL = ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_GOODS_PRICE", "DAYS_DECISION"]
# Other numeric hub columns, summarised by their mean only (values as stored).
PREVIOUS_MEAN_ONLY = ["HOUR_APPR_PROCESS_START", "AMT_DOWN_PAYMENT", "SELLERPLACE_AREA",
                      "CNT_PAYMENT", "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE",
                      "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE", "DAYS_TERMINATION",
                      "NFLAG_INSURED_ON_APPROVAL"]
# Loan summaries carried up; clashing POS and card names take _X and _Y.
DETAIL_MEAN_ONLY = (INSTALLMENT_COLUMNS
                    + ["MONTHS_BALANCE_MAX", "MONTHS_BALANCE_MEAN", "MONTHS_BALANCE_SIZE",
                       "SK_DPD_MAX_X", "SK_DPD_MEAN_X", "SK_DPD_DEF_MAX", "SK_DPD_DEF_MEAN"]
                    + ["AMT_BALANCE_MAX", "AMT_BALANCE_MEAN", "AMT_BALANCE_SUM",
                       "AMT_CREDIT_LIMIT_ACTUAL_MAX", "AMT_CREDIT_LIMIT_ACTUAL_MEAN",
                       "SK_DPD_MAX_Y", "SK_DPD_MEAN_Y"])


def previous_rollup(previous: DataFrame, installments: DataFrame, pos_cash: DataFrame,
                    card: DataFrame) -> DataFrame:
    """Per applicant: earlier applications with their loan summaries averaged.

    Each loan is left-joined to its instalment, POS and card summaries (one row
    per loan each, so these joins cannot fan out), then rolled up per applicant.
    """
    inst = installment_rollup(installments)
    pos = (pos_rollup(pos_cash).drop("status_share")
           .withColumnRenamed("SK_DPD_MAX", "SK_DPD_MAX_X")
           .withColumnRenamed("SK_DPD_MEAN", "SK_DPD_MEAN_X"))
    crd = (card_rollup(card).drop("status_share")
           .withColumnRenamed("SK_DPD_MAX", "SK_DPD_MAX_Y")
           .withColumnRenamed("SK_DPD_MEAN", "SK_DPD_MEAN_Y"))
    hub = (previous.select("SK_ID_PREV", "SK_ID_CURR", *PREVIOUS_FULL, *PREVIOUS_MEAN_ONLY)
           .join(inst, "SK_ID_PREV", "left")
           .join(pos, "SK_ID_PREV", "left")
           .join(crd, "SK_ID_PREV", "left"))
    aggs: list[Column] = []
    for c in PREVIOUS_FULL:
        aggs += [F.min(c).cast("double").alias(f"PRV_{c}_MIN"),
                 F.max(c).cast("double").alias(f"PRV_{c}_MAX"),
                 F.avg(c).alias(f"PRV_{c}_MEAN")]
    for c in PREVIOUS_MEAN_ONLY + DETAIL_MEAN_ONLY:
        aggs.append(F.avg(c).alias(f"PRV_{c}_MEAN"))
    return hub.groupBy("SK_ID_CURR").agg(*aggs)


def previous_rollup_columns() -> list[str]:
    cols = []
    for c in PREVIOUS_FULL:
        cols += [f"PRV_{c}_MIN", f"PRV_{c}_MAX", f"PRV_{c}_MEAN"]
    return cols + [f"PRV_{c}_MEAN" for c in PREVIOUS_MEAN_ONLY + DETAIL_MEAN_ONLY]


def flatten_history(applicants: DataFrame, bureau: DataFrame, bureau_balance: DataFrame, previous: DataFrame,
                    installments: DataFrame, pos_cash: DataFrame, card: DataFrame) -> DataFrame:
    """The master table: one row per applicant with every history summary.

    All summaries are keyed by applicant, so the left joins keep the row count
    of ``applicants``; applicants without history get nulls.
    """
    bu = bureau_rollup(bureau)
    prv = previous_rollup(previous, installments, pos_cash, card)
    months = monthly_features(applicants, bureau, bureau_balance)
    return applicants.join(bu, "SK_ID_CURR", "left").join(months, "SK_ID_CURR", "left").join(prv, "SK_ID_CURR", "left")
