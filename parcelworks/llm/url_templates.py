"""Address filters: fixed host and path rules, and path templates learned from what the rules judge.

Addresses that a rule fits are labelled by it. Per host, paths form a tree; segments
that look like identifiers or are rare among their siblings become wildcards, and
branches of one shape with like shares of blocked addresses are merged. A branch that no
rule judges joins the judged ones of its shape on the same host. A template is rejected
when its smoothed share of blocked addresses is high, and then also rejects the
addresses no rule fits. Without a judged address on the host, nothing is rejected.

The tree is built level by level from counts per branch, so a host with a third of
all addresses is spread over as many tasks as it has branches.

Defined results: a null address or one without ``://`` has an empty host and path and
is allowed unless its template is rejected; repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.storage import fresh_key, write_once

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

DEPTH = 4  # levels at which rare segments become wildcards; below, only identifiers do
MIN_SHARE = 0.01  # of its siblings' addresses, for a segment that is kept
MERGE_WITHIN = 2.0  # standard errors
SMOOTHING = 2.0  # blocked and as many allowed addresses that every template starts with
REJECT_FROM = 0.9
_IDENTIFIER = r"[0-9]|^[0-9a-fA-F-]{8,}$|^.{40,}$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a slash, query or fragment, in lower case; then up to query or fragment."""
    parts = r"(?s)://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), _UPPER, _LOWER), F.regexp_extract(text, parts, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and the beginning of the path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _generalised(rows: DataFrame) -> DataFrame:
    """``rows`` (host, segments, n, blocked, labelled) with their ``template``, one level after the other."""
    rows = rows.withColumn("template", F.lit(""))
    for level in range(DEPTH):
        segment = F.get("segments", F.lit(level))
        segment = F.when(segment.rlike(_IDENTIFIER), F.lit("*")).otherwise(segment)
        rows = rows.withColumn("segment", segment)
        branches = rows.where("segment is not null").groupBy("host", "template", "segment").agg(F.sum("n").alias("many"))
        total = branches.groupBy("host", "template").agg(F.sum("many").alias("total"))
        rare = branches.join(total, ["host", "template"]).where(F.col("many") < MIN_SHARE * F.col("total"))
        rare = rare.select(*[fresh_key(F.col(c)).alias(f"_{c}") for c in ("host", "template", "segment")])
        same = [fresh_key(F.col(c)) == F.col(f"_{c}") for c in ("host", "template", "segment")]
        kept = F.when(F.col("segment").isNull(), "").when(F.col("_host").isNull(), F.concat(F.lit("/"), "segment")).otherwise("/*")
        rows = rows.join(rare, same, "left").withColumn("template", F.concat("template", kept)).drop("_host", "_template", "_segment")
        rows = rows.groupBy("host", "segments", "template").agg(*[F.sum(c).alias(c) for c in ("n", "blocked", "labelled")])
    deeper = F.transform(F.slice("segments", DEPTH + 1, F.greatest(F.size("segments"), F.lit(1))), lambda s: F.concat(F.lit("/"), s))
    return rows.withColumn("template", F.concat("template", F.array_join(deeper, "")))


def rejected_templates(templates: DataFrame) -> DataFrame:
    """``host`` and ``template`` of the templates that are mostly blocked.

    A template joins the others that differ from it only in the last named segment if its
    share of blocked addresses is within ``MERGE_WITHIN`` standard errors of theirs together, or if
    no rule judges any of its addresses.
    """
    each = templates.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    each = each.withColumn("family", F.regexp_replace("template", r"/[^/*]+((?:/\*+)*)$", "/*$1"))
    family = each.groupBy("host", "family").agg(F.sum("blocked").alias("f_blocked"), F.sum("labelled").alias("f_labelled"))
    share = F.col("f_blocked") / F.greatest("f_labelled", F.lit(1))
    error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
    alike = (F.col("labelled") == 0) | (F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - share) <= MERGE_WITHIN * error)
    blocked, labelled = [F.when(alike, F.col(f"f_{c}")).otherwise(F.col(c)) for c in ("blocked", "labelled")]
    purity = (blocked + SMOOTHING) / (labelled + 2 * SMOOTHING)
    return each.join(family, ["host", "family"]).where((labelled > 0) & (purity >= REJECT_FROM)).select("host", "template")


def judge_addresses(pages: DataFrame, rules: dict[str, str] = RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: ``id``, ``host``, ``path``, the fitting ``rule`` or null, and ``verdict``."""
    host, path = host_and_path(F.col(url_column))
    parsed = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]) if rules else F.lit(None)
    by_rule = F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]) if rules else F.lit(None).cast("string")
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shaped = F.transform(segments, lambda s: F.when(s.rlike(_IDENTIFIER), F.lit("*")).otherwise(s))
    parsed = write_once(parsed.withColumn("by_rule", by_rule).withColumn("segments", shaped), "addresses")
    counts = parsed.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("by_rule") == "block").alias("blocked"),
        F.count("by_rule").alias("labelled"),
    )
    templates = write_once(_generalised(counts), "templates")
    rejected = templates.join(rejected_templates(templates), ["host", "template"], "left_semi")
    rejected = rejected.select(fresh_key(F.col("host")).alias("_host"), F.concat_ws("/", "segments").alias("_segments")).distinct()
    same = (fresh_key(F.col("host")) == F.col("_host")) & (F.concat_ws("/", "segments") == F.col("_segments"))
    learned = F.when(F.col("_host").isNull(), "allow").otherwise("block")
    return parsed.join(rejected, same, "left").select("id", "host", "path", "rule", F.coalesce("by_rule", learned).alias("verdict"))
