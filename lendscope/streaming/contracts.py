"""Rules for request payloads, frozen from a table and enforced on later loads.

A contract is itself a table with one row per field and rule. It is written once and read back for
every load, so a changed source table does not change what later loads are held to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lendscope.streaming.requests import is_number, with_payload


def freeze_contract(table: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The rules that ``table`` itself keeps: ``field``, ``rule``, ``kind`` and ``bound``.

    Every field must be present and of its column's kind (``numeric`` or ``string``). It may be null
    only if the column holds nulls, and a number must lie between the column's smallest and largest.
    """
    numeric = {name for name in fields if isinstance(table.schema[name].dataType, NumericType)}

    def bound(function, name: str) -> Column:
        return (function(name) if name in numeric else F.lit(None)).cast("double")

    seen = table.select(*fields).agg(*[
        F.struct(F.lit(name).alias("field"), F.lit("numeric" if name in numeric else "string").alias("kind"),
                 (F.count(name) < F.count(F.lit(1))).alias("nulls"), bound(F.min, name).alias("min"),
                 bound(F.max, name).alias("max")).alias(name) for name in fields])
    column = seen.select(F.explode(F.array(*fields)).alias("c")).select("c.*")
    none = F.lit(None).cast("double")
    rules = [F.struct(F.lit(rule).alias("rule"), value.alias("bound"), applies.alias("applies")) for rule, value, applies in (
        ("present", none, F.lit(True)), ("not_null", none, ~F.col("nulls")), ("type", none, F.lit(True)),
        ("min", F.col("min"), F.col("min").isNotNull()), ("max", F.col("max"), F.col("max").isNotNull()))]
    return column.select("field", "kind", F.explode(F.array(*rules)).alias("r")).where("r.applies").select(
        "field", "r.rule", "kind", "r.bound")


def breaks(v: Column, field: str, rule: str, kind: str, bound: float | None) -> Column:
    """Whether the payload ``v`` breaks a rule. A missing, null or mistyped value breaks only the rule
    about that."""
    path = "$.features." + field
    found = F.schema_of_variant(F.variant_get(v, path, "variant"))
    if rule == "present":
        return found.isNull()
    if rule == "not_null":
        return F.coalesce(found == "VOID", F.lit(False))
    fits = is_number(found) if kind == "numeric" else found == "STRING"
    if rule == "type":
        return F.coalesce((found != "VOID") & ~fits, F.lit(False))
    value = F.when(fits, F.try_variant_get(v, path, "double"))
    return F.coalesce(value < bound if rule == "min" else value > bound, F.lit(False))


def enforce_contract(requests: DataFrame, contract: DataFrame) -> DataFrame:
    """Failures of every rule in one pass: ``field``, ``rule``, ``bound``, ``failures``, ``passed``.

    Only payloads that are a JSON object with an object ``features`` are checked. The contract's rows
    are read by the driver; there are at most five for each field.
    """
    rules = contract.orderBy("field", "rule").collect()
    v = F.col("_v")
    whole, features = F.schema_of_variant(v), F.schema_of_variant(F.variant_get(v, "$.features", "variant"))
    checked = with_payload(requests).where(whole.startswith("OBJECT") & features.startswith("OBJECT"))
    counts = checked.agg(*[F.count_if(breaks(v, r.field, r.rule, r.kind, r.bound)).alias(f"_{i}") for i, r in enumerate(rules)])
    rows = [F.struct(F.lit(r.field).alias("field"), F.lit(r.rule).alias("rule"), F.lit(r.bound).cast("double").alias("bound"),
                     F.col(f"_{i}").alias("failures")) for i, r in enumerate(rules)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*", (F.col("r.failures") == 0).alias("passed"))
