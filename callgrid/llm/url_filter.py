"""URL filter by rules and by a tree of path templates.

Explicit host and path rules come first. Every other URL is judged by its
template: within its host, path segments that vary are generalised to ``*``.
Each template counts the URLs below it; those without a bad mark are good. A
branch whose share of good URLs doesn't differ from its siblings' beyond chance
is merged with them, and shares are smoothed towards the level above (parent,
host, all URLs). A rule speaks for the templates it covers, not for their
siblings, so the levels above leave URLs with a rule out. A template is
rejected when its smoothed share of good URLs is below one half, or when it has
no good URL at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.staging import staged

#: Host and path rules: a rule covers the host with its subdomains and all paths that begin with its path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Words that mark a URL without a rule as a bad example.
BAD_WORDS = ("casino", "bets", "poker", "porn", "xxx", "viagra")
#: A segment value stays literal from this share of the URLs of its host with as many segments.
LITERAL_SHARE = 0.05
#: Weight of the level above, in URLs, and standard errors within which branches merge and segment values count as alike.
PRIOR, MERGE_ERRORS = 5.0, 2.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def pattern_of(path: Column) -> Column:
    """The path with ``*`` for each segment that has a digit."""
    return F.regexp_replace(path, "[^/]*[0-9][^/]*", "*")


def _surprise(seen: Column, expected: Column) -> Column:
    """``seen * ln(seen / expected)``, 0 for nothing seen."""
    return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)


def literal_segments(slots: DataFrame) -> DataFrame:
    """(host, segments, at, value) of the values that stay literal, from ``slots`` with their ``urls`` and ``good`` ones.

    A value stays when it has a fair share of the URLs at its place, or when it
    has more URLs than the values there have on average, or another share of
    good ones, by more than chance gives among so many values (Chernoff bounds).
    """
    place = ["host", "segments", "at"]
    totals = slots.groupBy(*place).agg(F.sum("urls").alias("all"), F.sum("good").alias("all_good"), F.count("*").alias("values"))
    urls, good, mean = F.col("urls"), F.col("good"), F.col("all") / F.col("values")
    chance = F.ln("values") + MERGE_ERRORS ** 2 / 2
    larger = (urls > mean) & (_surprise(urls, mean) - (urls - mean) > chance)
    share = F.col("all_good") / F.col("all")
    other = _surprise(good, urls * share) + _surprise(urls - good, urls * (1 - share)) > chance
    return slots.join(totals, place).where((urls >= LITERAL_SHARE * F.col("all")) | larger | other).select(*place, "value")


def with_templates(patterns: DataFrame) -> DataFrame:
    """``patterns`` (host, pattern, urls, good, ...) with ``template`` and the template one level above, ``parent``.

    Segments with a digit are variable by themselves; others unless their value
    stands out among the host's URLs with as many segments.
    """
    segments = F.split("pattern", "/")
    pieces = patterns.select("host", "pattern", "urls", "good", F.size(segments).alias("segments"), F.posexplode(segments).alias("at", "value"))
    slots = pieces.groupBy("host", "segments", "at", "value").agg(F.sum("urls").alias("urls"), F.sum("good").alias("good"))
    literals = staged(literal_segments(staged(slots, "url-segments")), "url-literals").withColumn("literal", F.lit(True))
    kept = F.struct("at", F.when(F.col("literal"), F.col("value")).otherwise("*").alias("value"))
    templates = (pieces.join(literals, ["host", "segments", "at", "value"], "left").groupBy("host", "pattern")
                       .agg(F.array_join(F.sort_array(F.collect_list(kept))["value"], "/").alias("template")))
    # The level above: the last literal segment made variable as well.
    return (patterns.join(templates, ["host", "pattern"])
                    .withColumn("parent", F.regexp_replace("template", r"(^|/)[^/*]+((/\*?)*)$", "$1*$2")))


def _share(good: str, urls: str, above: Column) -> Column:
    return (F.col(good) + PRIOR * above) / (F.col(urls) + PRIOR)


def judge_templates(patterns: DataFrame) -> DataFrame:
    """(host, template, purity) from ``patterns`` with host, template, parent and numbers of URLs:
    ``urls``, ``good``, and ``free`` and ``free_good`` among those that no rule covers."""
    templates = staged(patterns.groupBy("host", "template", "parent").agg(*[F.sum(n).alias(n) for n in ("urls", "good", "free", "free_good")]), "url-templates")
    total = templates.agg((F.coalesce(F.sum("free_good"), F.lit(0)) + 1) / (F.coalesce(F.sum("free"), F.lit(0)) + 2)).first()[0]
    sums = lambda kind: [F.sum("free_good").alias(f"{kind}_good"), F.sum("free").alias(f"{kind}_urls")]
    parents = templates.groupBy("host", "parent").agg(*sums("parent"))
    hosts = templates.groupBy("host").agg(*sums("host"))
    above = _share("parent_good", "parent_urls", _share("host_good", "host_urls", F.lit(total)))
    error = F.sqrt(F.col("above") * (1 - F.col("above")) / F.col("urls"))
    alike = F.abs(F.col("good") / F.col("urls") - F.col("above")) <= MERGE_ERRORS * error
    purity = F.when(F.col("good") == 0, 0.0).when(alike, F.col("above")).otherwise(_share("good", "urls", F.col("above")))
    return (templates.join(parents, ["host", "parent"]).join(hosts, "host").withColumn("above", above)
                     .select("host", "template", purity.alias("purity")))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, bad_words=BAD_WORDS, id_column: str = "page_id", url: str = "url") -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block), template and purity of every page.

    A rule's verdict wins; it also marks the page for its template. A null
    URL, or one without ``://``, has empty host and path and is judged as such.
    """
    address = pages[url].cast("string")
    urls = pages.select(pages[id_column].alias("page_id"), host_of(address).alias("host"), path_of(address).alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None).cast("string")
    bad = F.concat("host", "path").rlike("|".join(bad_words)) if bad_words else F.lit(False)
    urls = (urls.withColumn("__ruled", ruled).withColumn("free", F.col("__ruled").isNull())
                .withColumn("good", F.when(F.col("free"), ~bad).otherwise(F.col("__ruled") == "allow")))
    urls = staged(urls.withColumn("pattern", pattern_of(F.col("path"))), "urls")
    counts = [F.count("*").alias("urls"), F.count_if("good").alias("good"), F.count_if("free").alias("free"), F.count_if(F.col("good") & F.col("free")).alias("free_good")]
    patterns = staged(with_templates(staged(urls.groupBy("host", "pattern").agg(*counts), "url-patterns")), "patterns")
    purities = patterns.select("host", "pattern", "template").join(judge_templates(patterns), ["host", "template"])
    judged = urls.join(staged(purities, "judged-patterns"), ["host", "pattern"], "left")
    verdict = F.coalesce("__ruled", F.when(F.col("purity") < 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's address is allowed or blocked."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
