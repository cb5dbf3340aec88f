"""URL filters: allow and block rules, extended by a tree of path templates for each host.

Rules decide the URLs they fit. From those, the tree learns about the others: under each
host, path segments that vary become wildcards, branches with statistically similar shares
of blocked URLs merge, and a template whose smoothed share of blocked URLs is high rejects
every URL that follows it. A branch about which rules tell too little joins those siblings
whose URLs go on in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import keep


@dataclass(frozen=True)
class Rule:
    """`site` is a host and a path prefix, such as `example.net/en/`."""
    verdict: str
    site: str


RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"),
         Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))

#: Segments that are variable by their shape: numbers, long hexadecimal strings, dates.
VARIABLE = r"^([0-9]+|[0-9a-fA-F-]{16,}|[0-9]{4}-[0-9]{2}(-[0-9]{2})?)(\.[a-z]{2,5})?$"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no `://`."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/]*", 0)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.site)):
        site, slash, start = r.site.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(r.site).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def alike(known: Column, bad: Column) -> Column:
    """Wildcard of branches with `bad` blocked ones among `known` URLs: those whose blocked
    share is surely (by its Wilson interval) on the same side of one half are alike."""
    share, z = bad / known, 1.96
    middle = (share + z * z / (2 * known)) / (1 + z * z / known)
    spread = z * F.sqrt(share * (1 - share) / known + z * z / (4 * known * known)) / (1 + z * z / known)
    return (F.when(known == 0, "*").when(middle - spread > 0.5, "*blocked")
            .when(middle + spread < 0.5, "*allowed").otherwise("*mixed"))


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, depth: int = 6, common: float = 0.02,
                reject: float = 0.5, weight: float = 2.0, expected: float = 0.1) -> DataFrame:
    """Verdict on each URL of `pages` (page_id, url; other columns are ignored).

    Returns page_id, url, host, path, rule (null if none fits), template and verdict. A
    segment with fewer than a `common` share of its siblings' URLs is variable; segments
    after the first `depth` form one last wildcard. A template rejects if its share of
    blocked URLs, smoothed by `weight` URLs with an `expected` share, reaches `reject`; so
    a template of which no rule tells anything allows. Null, empty and malformed URLs
    have an empty host and path and are allowed. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    judged = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
              .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    paths = keep(judged.groupBy("host", "path")
                 .agg(F.count("*").alias("n"), F.count("fit").alias("known"),
                      F.count(F.when(F.col("fit.verdict") == "block", 1)).alias("bad"))
                 .withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
                 .withColumn("template", F.lit("")))

    for level in range(1, depth + 1):
        deeper = F.size("segments") >= level
        if level > 1 and paths.where(deeper).isEmpty():
            break
        segment = F.when(deeper, F.when(F.get("segments", F.lit(level - 1)).rlike(VARIABLE), "*")
                         .otherwise(F.get("segments", F.lit(level - 1))))
        paths = paths.withColumn("segment", segment)
        # how URLs go on below a branch: one bit for each continuation, variable segments aside
        onward = F.transform(F.slice("segments", level + 1, depth), lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))
        branches = (paths.where(deeper).withColumn("continuation", F.xxhash64(onward)).groupBy("host", "template", "segment")
                    .agg(*(F.sum(c).alias(c) for c in ("n", "known", "bad")),
                         F.bit_or(F.expr("shiftleft(1L, cast(pmod(continuation, 64) as int))")).alias("shape")))
        siblings = branches.groupBy("host", "template").agg(F.sum("n").alias("among"))
        branches = branches.join(siblings, ["host", "template"]).withColumn(
            "varies", (F.col("segment") == "*") | (F.col("n") < common * F.col("among")))
        kin = (branches.where("varies").groupBy("host", "template", "shape")
               .agg(F.sum("known").alias("kin_known"), F.sum("bad").alias("kin_bad")))
        own, kins = alike(F.col("known"), F.col("bad")), alike(F.col("kin_known"), F.col("kin_bad"))
        step = F.when(own.isin("*blocked", "*allowed"), own).otherwise(kins)
        steps = (branches.join(kin, ["host", "template", "shape"], "left")
                 .select("host", "template", "segment", F.when(F.col("varies"), step).otherwise(F.col("segment")).alias("step")))
        paths = keep(paths.join(steps, ["host", "template", "segment"], "left")
                     .withColumn("template", F.concat("template", F.when(F.col("step").isNull(), "")
                                                      .otherwise(F.concat(F.lit("/"), "step"))))
                     .drop("segment", "step"))
    paths = paths.withColumn("template", F.concat("template", F.when(F.size("segments") > depth, "/**").otherwise("")))

    templates = (paths.groupBy("host", "template").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))
                 .withColumn("rejects", (F.col("bad") + weight * expected) / (F.col("known") + weight) >= reject))
    learned = paths.join(templates.select("host", "template", "rejects"), ["host", "template"])
    return (judged.join(learned.select("host", "path", "template", "rejects"), ["host", "path"])
            .select("page_id", "url", "host", "path", F.col("fit.rule").alias("rule"), "template",
                    F.coalesce("fit.verdict", F.when(F.col("rejects") & (F.col("host") != ""), "block").otherwise("allow"))
                    .alias("verdict")))
