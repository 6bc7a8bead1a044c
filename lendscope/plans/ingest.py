"""Ingestion jobs: staging raw tables, input manifests and the gated applicant snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import quality
from lendscope.session import work_path
from lendscope.sources.tables import (RAW_TABLES, declared_schema, nan_to_null, read_table,
                                      table_path)


class IngestRejected(RuntimeError):
    """Raised when a contract rule fails; carries the full failure report."""

    def __init__(self, report: list[dict]):
        failed = [r for r in report if not r["passed"]]
        super().__init__(f"{len(failed)} contract rule(s) failed: {failed}")
        self.report = report


def file_manifest(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Name, size and MD5 of each input file (content read as binary, nothing parsed)."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        F.col("length").alias("size_bytes"), F.md5("content").alias("md5"))


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_manifest(spark, [table_path(data_dir, t) for t in RAW_TABLES])


def check_declared(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail when a stored column is missing or has another type than declared."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, name)).schema.fields}
    for f in declared_schema(name).fields:
        if f.name not in stored:
            raise ValueError(f"{name}: column {f.name} is missing")
        if stored[f.name] != f.dataType:
            raise ValueError(f"{name}: column {f.name} is {stored[f.name].simpleString()}, "
                             f"declared {f.dataType.simpleString()}")


def run_stage_raw_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read each raw table with its declared schema, NaN to null, overwrite its stage table."""
    reports = []
    for name in RAW_TABLES:
        check_declared(spark, data_dir, name)
        raw = read_table(spark, data_dir, name, clean_nan=False)
        nan_to_null(raw).write.mode("overwrite").option("compression", "snappy").parquet(
            f"{out_dir}/{name}")
        stats = raw.agg(F.count(F.lit(1)).alias("rows"), quality.nan_cells(raw).alias("nan_converted"),
                        (quality.null_cells(raw) + quality.nan_cells(raw)).alias("null_cells"))
        reports.append(stats.select(F.lit(name).alias("table_name"), "rows",
                                    F.col("nan_converted").cast("long").alias("nan_converted"),
                                    F.col("null_cells").cast("long").alias("null_cells")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def stage_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stage_raw_tables(spark, data_dir, work_path(spark, "stage_raw_tables"))


def run_validated_ingest(spark: SparkSession, data_dir: str, out_dir: str, version: str = "v1",
                         raise_on_failure: bool = True) -> DataFrame:
    """Validate the whole applicant table, then write a downcast snapshot if all rules pass.

    The report is computed in one pass before anything is written; the input
    file's MD5 is recorded beside the snapshot.
    """
    app = spark.read.parquet(table_path(data_dir, "application"))  # with its stored columns and types
    file_manifest(spark, [table_path(data_dir, "application")]).write.mode("overwrite").parquet(
        f"{out_dir}/lineage")
    report_rows = [r.asDict() for r in quality.validate(app).collect()]
    report = spark.createDataFrame(report_rows, "column_name string, rule string, failures long, "
                                                "passed boolean")
    report.write.mode("overwrite").parquet(f"{out_dir}/validation_report")
    if all(r["passed"] for r in report_rows):
        quality.downcast_numeric(app).write.mode("overwrite").parquet(
            f"{out_dir}/application_{version}.parquet")
    elif raise_on_failure:
        raise IngestRejected(report_rows)
    return report


def validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate's rule report; the snapshot is written only when every rule passes."""
    return run_validated_ingest(spark, data_dir, work_path(spark, "validated_ingest"),
                                raise_on_failure=False)
