"""Allow and block rules for URLs, matched by a sort-merge range join.

A host read backwards, label by label, is a key under which every domain is a
prefix of its subdomains: ``a.example.net`` becomes ``net.example.a.``.  A
rule's host is thus one interval of keys, and intervals either nest or lie
apart.  The rules' interval ends are sorted once; a sweep over them keeps the
stack of open rules, so that each end carries every rule that holds from there
on.  URLs are dealt evenly into blocks, each block is sorted together with the
interval ends, and every URL takes over the stack of the last end before it.
The work grows as the number of URLs, whatever the number of rules, and a host
that holds most URLs is spread over all blocks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
OPEN_RULES = "array<struct<length: int, rule: string, path: string, verdict: string>>"


def host_key(host: str) -> str:
    return "".join(f"{label}." for label in reversed(host.split(".")))


def interval_ends(rules: Sequence[tuple[str, str]]) -> list[dict]:
    """Interval ends in key order, each with the rules that hold from there on.

    ``rules`` are (verdict, host and path), such as ``("block", "example.com/de/")``.
    """
    by_host: dict[str, list[dict]] = {}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host_key(host.translate(str.maketrans(UPPER, LOWER))), []).append(
            {"length": len(rule), "rule": rule, "path": slash + path, "verdict": verdict})
    ends: list[dict] = []
    stack: list[str] = []

    def emit(key: str) -> None:
        ends.append({"key": key, "place": len(ends), "open": [r for k in stack for r in by_host[k]]})

    def close() -> None:
        emit(stack.pop()[:-1] + "/")  # "/" follows "." and no host holds it

    for key in sorted(by_host):
        while stack and not key.startswith(stack[-1]):
            close()
        stack.append(key)
        emit(key)
    while stack:
        close()
    return ends


def judge_urls(pages: DataFrame, id_col: str, url_col: str, rules: Sequence[tuple[str, str]],
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: its id, host, path, deciding rule and verdict.

    The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; the path runs from there to ``?``, ``#`` or the
    end.  A rule fits its host and all subdomains if the path starts with the
    rule's; the longest rule wins, ties go to the greater text.  Without a rule
    the verdict is ``default``.  A null url, or one without ``://``, has an
    empty host and path and fits no rule.  Repeated rows and null ids stay;
    other columns of ``pages`` are not read.
    """
    spark = pages.sparkSession
    blocks = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    url = F.coalesce(F.col(url_col), F.lit(""))
    urls = (
        pages.select(F.col(id_col).alias("id"), url.alias("url"))
        .select("id", F.translate(F.regexp_extract("url", URL_PARTS, 1), UPPER, LOWER).alias("host"),
                F.regexp_extract("url", URL_PARTS, 2).alias("path"))
        .withColumn("key", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")))
        .withColumn("block", F.pmod(F.xxhash64("id", "host", "path"), F.lit(blocks)).cast("int"))
    )
    ends = (
        spark.range(1)
        .select(F.explode(F.from_json(F.lit(json.dumps(interval_ends(rules))),
                                      f"array<struct<key: string, place: int, open: {OPEN_RULES}>>")).alias("end"))
        .select("end.*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    )
    sweep = Window.partitionBy("block").orderBy("key", F.col("place").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    fitting = F.array_max(F.filter("active", lambda r: F.col("path").startswith(r["path"])))
    return (
        urls.unionByName(ends, allowMissingColumns=True)
        .withColumn("active", F.last("open", ignorenulls=True).over(sweep))
        .where(F.col("place").isNull())
        .withColumn("best", fitting)
        .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
