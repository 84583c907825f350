"""Allow and block rules for page addresses, matched by a sorted sweep.

A rule names a host and the beginning of a path.  It fits the host itself and
all of its subdomains.  Written with the host's labels reversed
(``com.example`` + path), everything that a rule fits below one host lies in
one interval of sorted keys, and rules on the same host are either nested or
apart.  An address takes part with one key for each domain it lies in
(``com``, ``com.example``, ...).

The sweep sorts rule keys and address keys together.  The last rule at or
before an address key carries the stack of rules nested around it, and the
innermost of these that still covers the address is its match.  Each slice of
the addresses is swept together with all rules, so a popular domain spreads
over as many tasks as there are slices, and there are never more slices than
keep the copies of the rules below the number of addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.text import ascii_lower, read_table, text_or_empty

#: Action, host and path prefix of the default rules.
DEFAULT_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Address keys that one sorted slice holds at least.
SLICE_KEYS = 500_000
_END_OF_HOST = "\u0001"


def url_host(url: Column) -> Column:
    """Host of an address, A-Z in lower case; empty without ``://``."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Path of an address up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(text_or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _domains(host: Column) -> Column:
    """Reversed names of all domains a host lies in: com, com.example, com.example.www."""
    labels = F.reverse(F.split(host, r"\.", -1))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    )


def _nested_rules(rules: DataFrame) -> DataFrame:
    """One row per rule key with the stack of rules around it, outermost first, itself last."""
    host = ascii_lower(F.col("host"))
    rules = (
        rules.where("action is not null and host is not null and host <> '' and path is not null")
        .select("action", host.alias("host"), "path", F.element_at(_domains(host), -1).alias("domain"))
        .groupBy("domain", "host", "path")
        .agg(F.max("action").alias("action"))
    )
    rule = F.struct(F.length("path").alias("size"), F.concat("host", "path").alias("rule"), "action", "path")
    beginnings = rules.select(
        "domain",
        F.col("path").alias("inner"),
        F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n"),
    ).select("domain", "inner", F.substring("inner", F.lit(1), F.col("n")).alias("path"))
    return (
        beginnings.join(rules.select("domain", "path", rule.alias("rule")), ["domain", "path"])
        .groupBy("domain", "inner")
        .agg(F.sort_array(F.collect_list("rule")).alias("stack"))
        .select(F.concat("domain", F.lit(_END_OF_HOST), "inner").alias("key"), "stack")
    )


def match_url_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """The rows of ``pages`` with the rule that decides each address.

    Returns ``row`` (a struct of all columns of ``pages``, whatever their
    names), ``host``, ``path``, ``rule`` (host and path of the longest rule
    that fits, else NULL) and ``verdict`` (its action; ``allow`` where no rule
    fits).  A NULL or malformed address has an empty host and path and no
    rule.  Repeated rows are judged one by one.  Of rules equal in host and
    path, ``block`` wins.  ``rules`` has action, host and path; rows with a
    NULL there are ignored, and an empty table allows everything.
    """
    addresses = pages.select(
        F.struct("*").alias("row"),
        url_host(pages[url]).alias("host"),
        url_path(pages[url]).alias("path"),
        F.monotonically_increasing_id().alias("number"),
    )
    stacks = _nested_rules(rules)
    n_rules, n_pages = stacks.count(), pages.select(F.lit(1)).count()
    slices = max(1, n_pages // max(SLICE_KEYS, n_rules))
    number = F.col("number")
    keys = addresses.select(
        F.pmod(F.xxhash64(number), F.lit(slices)).alias("slice"),
        number,
        "row",
        "host",
        "path",
        F.explode_outer(_domains(F.col("host"))).alias("domain"),
    ).withColumn("key", F.concat("domain", F.lit(_END_OF_HOST), "path"))
    swept = stacks.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).unionByName(
        keys.drop("domain"), allowMissingColumns=True
    )
    sweep = Window.partitionBy("slice").orderBy("key", F.col("number").asc_nulls_first())
    active = F.last("stack", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    covering = F.filter("active", lambda rule: F.startswith(F.col("path"), rule["path"]))
    # A stack belongs to one domain: the rule's host is compared as well as its path.
    same_host = F.substring_index("key", _END_OF_HOST, 1) == F.substring_index("active_key", _END_OF_HOST, 1)
    active_key = F.last(F.when(F.col("stack").isNotNull(), F.col("key")), ignorenulls=True).over(
        sweep.rowsBetween(Window.unboundedPreceding, 0)
    )
    found = (
        swept.withColumns({"active": active, "active_key": active_key})
        .where("number is not null")
        .withColumn("match", F.when(same_host, F.element_at(F.when(F.size(covering) > 0, covering), -1)))
    )
    longest = F.max(
        F.when(
            F.col("match").isNotNull(),
            F.struct(F.length("match.rule").alias("size"), F.col("match.rule"), F.col("match.action")),
        )
    )
    return (
        found.groupBy("number")
        .agg(F.first("row").alias("row"), F.first("host").alias("host"), F.first("path").alias("path"), longest.alias("best"))
        .select("row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit("allow")).alias("verdict"))
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "action string, host string, path string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return match_url_rules(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
