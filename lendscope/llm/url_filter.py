"""Judging pages by their url: explicit rules first, learned path templates for the rest.

The pages that a rule decides, and others with a label, are examples. Per host, path segments that vary from page to
page become wildcards, which turns paths into templates (``/en/*``); sibling templates whose share
of blocked examples does not differ significantly are merged; a template is rejected when its
smoothed share of blocked examples is high. Templates without examples are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import read, store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and the paths that start with ``path``."""
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a url; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else nulls; on a tie the longer host wins."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        text = F.when(rule.fits(), rule.text).otherwise(text)
        verdict = F.when(rule.fits(), rule.verdict).otherwise(verdict)
    return text, verdict


def path_templates(pages: DataFrame, many: int = 20, repeated: int = 10, depth: int = 8) -> DataFrame:
    """Add ``template`` to rows with ``host``, ``path`` and ``ruled`` (null without an example).

    A segment stays literal in its place on a host if it leads on to pages with examples, if
    ``many`` pages have it, or if three pages do and the place has few values: one for ``repeated``
    pages or more. All others become ``*``. So a last segment, which names single pages, does not
    keep an example from standing for its siblings.
    What follows the first ``depth`` - 1 segments counts as one segment.
    """
    parts = F.split(F.regexp_replace("path", "^/", ""), "/", depth)
    paths = pages.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.count("ruled").alias("labelled"))
    placed = paths.select("*", F.size(parts).alias("parts"), F.posexplode(parts).alias("place", "part"))
    leads_on = F.when(F.col("place") < F.col("parts") - 1, F.col("labelled")).otherwise(0)
    seen = placed.groupBy("host", "place", "part").agg(F.sum("n").alias("n"), F.sum(leads_on).alias("labelled"))
    places = seen.groupBy("host", "place").agg(F.sum("n").alias("pages"), F.count(F.lit(1)).alias("values"))
    few = (F.col("n") > 2) & (F.col("pages") >= repeated * F.col("values"))
    literals = (seen.join(places, ["host", "place"]).filter((F.col("labelled") > 0) | (F.col("n") >= many) | few)
                .select("host", "place", "part", F.col("part").alias("literal")))
    general = F.struct("place", F.coalesce("literal", F.lit("*")).alias("part"))
    templates = (placed.join(literals, ["host", "place", "part"], "left").groupBy("host", "path")
                 .agg(F.sort_array(F.collect_list(general))["part"].alias("template")))
    return pages.join(templates, ["host", "path"])


def merge_similar(templates: DataFrame, z: float = 1.96) -> DataFrame:
    """Merge sibling branches with like shares of blocked examples; adds ``branch``.

    ``templates`` has one row per host and template with its numbers of ``labelled`` and
    ``blocked`` examples. Place by place, a branch becomes a wildcard if its share is within ``z``
    standard errors of that of all siblings together. Branches without examples, or whose siblings
    have none, stay apart.
    """
    longest = templates.agg(F.max(F.size("template"))).first()[0] or 0
    out = templates.withColumn("branch", F.col("template"))
    for place in range(longest):
        wild = F.transform("branch", lambda part, i: F.when(i == place, F.lit("*")).otherwise(part))
        out = out.withColumn("wild", wild)
        own, siblings = Window.partitionBy("host", "branch"), Window.partitionBy("host", "wild")
        n, bad = F.sum("labelled").over(own), F.sum("blocked").over(own)
        all_n, all_bad = F.sum("labelled").over(siblings), F.sum("blocked").over(siblings)
        out = (out.withColumn("n", n).withColumn("bad", bad)
               .withColumn("all_n", all_n).withColumn("all_bad", all_bad))
        rate = F.try_divide("all_bad", "all_n")
        error = F.sqrt(rate * (1 - rate) / F.greatest("n", F.lit(1)))
        alike = (F.col("n") > 0) & (F.col("all_n") > F.col("n")) & (F.abs(F.try_divide("bad", "n") - rate) <= z * error)
        out = out.withColumn("branch", F.when(alike, F.col("wild")).otherwise(F.col("branch")))
        out = out.drop("wild", "n", "bad", "all_n", "all_bad")
    return out


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, smoothing: float = 4.0,
               reject_at: float = 0.7, labels: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``.

    Without a rule, a page is blocked if (blocked + smoothing / 2) / (labelled + smoothing) of its
    branch reaches ``reject_at``. ``labels`` (``page_id`` and ``label``, "allow" or "block") adds
    examples: without a rule, a page's own label decides, and "block" if it has both. A null url, or one without ``://``, has empty host and path.
    """
    host, path = split_url(F.coalesce(F.col("url"), F.lit("")))
    rule, ruled = longest_rule(rules)
    parsed = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("rule", rule).withColumn("ruled", ruled))
    if labels is not None:
        known = labels.groupBy("page_id").agg(F.max("label").alias("label"))
        parsed = parsed.join(known, "page_id", "left").withColumn("ruled", F.coalesce("ruled", "label")).drop("label")
    placed = store(path_templates(parsed), "url-templates")
    stats = store(placed.groupBy("host", "template").agg(
        F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked")),
        "template-counts")
    branches = merge_similar(stats)
    whole = branches.groupBy("host", "branch").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
    rejected = ((F.col("bad") + smoothing / 2) / (F.col("n") + smoothing)) >= reject_at
    learned = branches.join(whole.select("host", "branch", rejected.alias("rejected")), ["host", "branch"])
    # A merged branch can look like a template without examples, which stays allowed.
    learned = learned.select("host", "template", "branch", (F.col("rejected") & (F.col("labelled") > 0)).alias("rejected"))
    verdict = F.coalesce("ruled", F.when(F.col("rejected"), "block").otherwise("allow"))
    return placed.join(learned, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"),
        F.concat(F.lit("/"), F.array_join("branch", "/")).alias("template"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_urls(read(spark, data_dir, "pages"))
