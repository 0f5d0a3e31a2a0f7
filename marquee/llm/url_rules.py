"""Allow and block rules for web addresses, by a sorted sweep.

A host is written with its labels reversed, so that a rule is a prefix of every
address it fits, and its fits form one interval of the sorted addresses. Two
such intervals are nested or apart. Sorting rules and addresses together and
carrying the stack of nested rules along therefore finds every fit without
comparing each address with each rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.ordering import in_slabs, latest

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Labels of a host in reverse, then the path, as one sortable key."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("./"), path)


def _stacks(rules: DataFrame) -> DataFrame:
    """Each rule key with the rules that are prefixes of it, shortest first."""
    lengths = F.sequence(F.lit(1), F.length("key"))
    prefixes = rules.select(F.col("key").alias("at"), F.explode(F.transform(lengths, lambda n: F.substring("key", F.lit(1), n))).alias("key"))
    held = F.struct(F.length("key").alias("n"), "key", "rule", "verdict")
    return prefixes.join(rules, "key").groupBy("at").agg(F.array_sort(F.collect_list(held)).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains, if the address's path starts with the rule's. The longest
    fitting rule (host and path together) decides; ``rule`` shows it as host
    and path. Without one, ``rule`` is null and ``verdict`` is ``default``.

    A null address, or one without ``://``, has an empty host and path. Of rules
    with the same host and path, the verdict that sorts first holds; null parts
    count as empty. Columns of ``pages`` with the names of results are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})

    given = rules.select(F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    given = given.withColumn("labels", F.split("host", r"\."))
    keyed = given.groupBy(_key(F.col("labels"), F.col("path")).alias("key")).agg(F.min(F.concat("host", "path")).alias("rule"), F.min("verdict").alias("verdict"))
    depth = given.agg(F.coalesce(F.max(F.size("labels")), F.lit(1)).alias("depth"))

    # An address stands once under its host and once under each parent domain
    # that is short enough to have a rule.
    urls = pages.select("host", "path").distinct().join(F.broadcast(depth))  # one row
    labels = F.split("host", r"\.")
    parents = F.sequence(F.lit(1), F.least(F.size(labels), F.col("depth")))
    keys = F.transform(parents, lambda n: _key(F.slice(labels, -n, n), F.col("path")))
    addresses = urls.select(F.explode(keys).alias("key"), F.lit(1).alias("kind"), "host", "path")
    starts = _stacks(keyed).select(F.col("at").alias("key"), F.lit(0).alias("kind"), "stack")
    line = in_slabs(starts.unionByName(addresses, allowMissingColumns=True), "key", "kind")
    swept = latest(line, F.col("stack"), ["key", "kind"], "active").where("kind = 1")

    # What no longer covers the address has been left behind: it comes off the stack.
    fits = F.filter("active", lambda r: F.startswith("key", r["key"]))
    top = F.try_element_at(fits, F.lit(-1))
    best = swept.select("host", "path", top.alias("top")).where("top is not null")
    best = best.groupBy("host", "path").agg(F.max_by("top", F.struct(F.length("top.rule"), "top.key")).alias("top"))
    judged = pages.join(best, ["host", "path"], "left")
    verdict = F.coalesce("top.verdict", F.lit(default))
    columns = [c for c in pages.columns if c not in ("host", "path")]
    return judged.select(*columns, "host", "path", F.col("top.rule").alias("rule"), verdict.alias("verdict"))
