"""Declared schemas and readers for the loan tables.

Every reader takes the data folder as an argument. Floating-point NaN is turned
into null on entry, because Spark orders NaN above every number and counts it
as a value; the loan data uses NaN only to mean "missing".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

# Declared schemas of the raw loan tables and the service tables, as stored.
SCHEMAS: dict[str, str] = {
    "application": (
        "SK_ID_CURR long, TARGET long, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
        "FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN int, AMT_INCOME_TOTAL double, "
        "AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
        "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
        "NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, DAYS_BIRTH int, "
        "DAYS_EMPLOYED int, DAYS_REGISTRATION double, DAYS_ID_PUBLISH int, OWN_CAR_AGE double, "
        "FLAG_EMP_PHONE int, FLAG_WORK_PHONE int, FLAG_PHONE int, OCCUPATION_TYPE string, "
        "CNT_FAM_MEMBERS double, REGION_RATING_CLIENT_W_CITY int, WEEKDAY_APPR_PROCESS_START string, "
        "HOUR_APPR_PROCESS_START int, REG_CITY_NOT_LIVE_CITY int, REG_CITY_NOT_WORK_CITY int, "
        "ORGANIZATION_TYPE string, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, "
        "LIVINGAREA_AVG double, DAYS_LAST_PHONE_CHANGE double, FLAG_DOCUMENT_3 int, "
        "AMT_REQ_CREDIT_BUREAU_YEAR double, DEF_30_CNT_SOCIAL_CIRCLE double"),
    "bureau": (
        "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT int, CREDIT_DAY_OVERDUE int, DAYS_CREDIT_ENDDATE double, "
        "DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG int, "
        "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_OVERDUE double, "
        "CREDIT_TYPE string, DAYS_CREDIT_UPDATE int, AMT_ANNUITY double"),
    "bureau_balance": "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string",
    "previous_application": (
        "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, "
        "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START int, "
        "FLAG_LAST_APPL_PER_CONTRACT string, NAME_CASH_LOAN_PURPOSE string, "
        "NAME_CONTRACT_STATUS string, DAYS_DECISION int, NAME_PAYMENT_TYPE string, "
        "CODE_REJECT_REASON string, NAME_TYPE_SUITE string, NAME_CLIENT_TYPE string, "
        "NAME_PRODUCT_TYPE string, CHANNEL_TYPE string, SELLERPLACE_AREA int, "
        "NAME_YIELD_GROUP string, CNT_PAYMENT double, DAYS_FIRST_DRAWING double, "
        "DAYS_FIRST_DUE double, DAYS_LAST_DUE_1ST_VERSION double, DAYS_LAST_DUE double, "
        "DAYS_TERMINATION double, NFLAG_INSURED_ON_APPROVAL double"),
    "installments_payments": (
        "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, "
        "NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
        "AMT_INSTALMENT double, AMT_PAYMENT double"),
    "pos_cash_balance": (
        "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"),
    "credit_card_balance": (
        "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_CURRENT double, AMT_PAYMENT_CURRENT double, "
        "AMT_TOTAL_RECEIVABLE double, CNT_DRAWINGS_CURRENT int, NAME_CONTRACT_STATUS string, "
        "SK_DPD int, SK_DPD_DEF int"),
    "score_snapshots": (
        "SK_ID_CURR long, model_version string, scored_at timestamp, probability double"),
    "appraisal_requests": (
        "request_id string, SK_ID_CURR long, event_time timestamp, received_at timestamp, "
        "completed_at timestamp, channel string, payload string"),
    "policy_documents": (
        "doc_id long, policy_code string, version int, title string, lang string, "
        "effective_from timestamp, body string"),
}

RAW_TABLES = ["application", "bureau", "bureau_balance", "previous_application",
              "installments_payments", "pos_cash_balance", "credit_card_balance"]

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def data_version(spark: SparkSession, data_dir: str) -> int:
    """A number that changes with the names, sizes or write times of the raw tables' files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, name) for name in RAW_TABLES]))  # contents are not read
    return files.select(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("v")).first()["v"]


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every float and double column, in one projection."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
                        .alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, clean_nan: bool = True) -> DataFrame:
    """Read one table with its declared schema (columns pruned by later selects)."""
    from lendscope.session import ensure_local_checkpoint_dir
    ensure_local_checkpoint_dir(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(declared_schema(name))
    df = reader.parquet(table_path(data_dir, name))
    return nan_to_null(df) if clean_nan else df


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per applicant: exact repeat rows of ``application`` counted once.

    Rows that share an id are identical copies, so keeping one row per id is the
    same as removing repeated rows, and hashes only the key.
    """
    return read_table(spark, data_dir, "application").dropDuplicates([KEY])


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (KEY, LABEL)) -> list[str]:
    """Numeric columns in table order, without the key and label."""
    from pyspark.sql.types import NumericType
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    from pyspark.sql.types import StringType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def read_csv_table(spark: SparkSession, path: str, name: str | None = None,
                   infer: bool = False) -> DataFrame:
    """Read a headed CSV table with its declared schema (or inferred types as a fallback).

    A declared schema avoids the extra pass of type inference and keeps types
    stable across files; empty fields and ``NaN`` become null.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if name is not None and name in SCHEMAS and not infer:
        reader = reader.schema(declared_schema(name))
    else:
        reader = reader.option("inferSchema", True)
    return nan_to_null(reader.csv(path))
