"""Custom pattern rules: validate them, check their examples, scan cells with them.

A rule is a row ``rule_name, description, definition, match_example,
nomatch_example, enabled``. Definitions are Java regular expressions, as
Spark runs them: case-sensitive, ``\\d`` and ``\\w`` ASCII, ``\\b`` treating
letters and digits of any script and ``_`` as word characters (spelled out
explicitly, so that this holds on every JDK).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piilens.session import ship_package
from piilens.sources.cells import KEY

LOG = logging.getLogger(__name__)
MODES = ("search", "full")


# Word characters for rule boundaries: letters and digits of any script, and '_'.
_W = r"[\p{L}\p{Nd}_]"
WORD_BOUNDARY = r"(?:(?<=" + _W + r")(?!" + _W + r")|(?<!" + _W + r")(?=" + _W + r"))"
NOT_WORD_BOUNDARY = r"(?:(?<=" + _W + r")(?=" + _W + r")|(?<!" + _W + r")(?!" + _W + r"))"


def portable_boundaries(pattern: str) -> str:
    """Spell out ``\\b`` and ``\\B`` outside character classes as explicit lookarounds.

    Java's own ``\\b`` changed between JDK versions (Unicode word characters
    up to 17, ASCII from 19 on); the explicit form keeps rules identical on
    every JDK. Escapes, quoted ``\\Q...\\E`` sections and ``\\b{g}`` are kept.
    """
    out, i, depth = [], 0, 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "Q":
                end = pattern.find("\\E", i + 2)
                end = len(pattern) if end < 0 else end + 2
                out.append(pattern[i:end])
                i = end
                continue
            if depth == 0 and nxt in "bB" and not pattern.startswith("{g}", i + 2):
                out.append(WORD_BOUNDARY if nxt == "b" else NOT_WORD_BOUNDARY)
            else:
                out.append(pattern[i : i + 2])
            i += 2
            continue
        if ch == "[":
            depth += 1
        elif ch == "]" and depth:
            depth -= 1
        out.append(ch)
        i += 1
    return "".join(out)


@F.pandas_udf(T.StringType())
def _portable_definitions(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for s in batches:
        yield s.map(lambda p: None if p is None else portable_boundaries(p))


def _compile_error(spark: SparkSession, definition: str | None) -> str | None:
    """Why Java cannot run a definition, searched or matched as a whole; None if it can."""
    if definition is None:
        return "definition is null"
    pattern = portable_boundaries(definition)
    try:
        for form in (pattern, full_match_pattern(pattern)):
            spark._jvm.java.util.regex.Pattern.compile(form)
    except IllegalArgumentException as exc:
        return str(exc) or "invalid pattern"
    return None


def _checked(rules: DataFrame) -> DataFrame:
    """The rules with ``_error``. Rules are configuration, so their definitions are compiled on the driver."""
    spark = rules.sparkSession
    definitions = [r[0] for r in rules.select("definition").distinct().collect()]
    errors = spark.createDataFrame([(d, _compile_error(spark, d)) for d in definitions], "_definition string, _error string")
    return rules.join(F.broadcast(errors), F.col("definition").eqNullSafe(F.col("_definition")), "left").drop("_definition")


def definition_check(rules: DataFrame) -> DataFrame:
    """``rule_name, enabled, valid, error``: whether each definition is a usable pattern."""
    return _checked(rules).select("rule_name", "enabled", F.col("_error").isNull().alias("valid"), F.col("_error").alias("error"))


def valid_rules(rules: DataFrame) -> DataFrame:
    """Rules with a usable definition; the others are quarantined."""
    return _checked(rules).where(F.col("_error").isNull()).drop("_error")


def full_match_pattern(definition: Column | str):
    if isinstance(definition, str):
        return r"\A(?:" + definition + r")\z"
    return F.concat(F.lit(r"\A(?:"), definition, F.lit(r")\z"))


def mode_pattern(definition: Column, mode: Column) -> Column:
    """The definition as searched, or anchored to the whole value in ``full`` mode."""
    return F.when(mode == F.lit("search"), definition).otherwise(full_match_pattern(definition))


def _labelled(examples: Column, expect: bool) -> Column:
    return F.transform(
        F.coalesce(examples, F.array().cast("array<string>")),
        lambda v: F.named_struct(F.lit("value"), v, F.lit("expect"), F.lit(expect)),
    )


def rule_examples(rules: DataFrame) -> DataFrame:
    """Per valid rule and mode: examples, disagreements with them and whether it passed.

    Each example is matched against its own rule's definition in the same row,
    so no rule is paired with another rule's examples.
    """
    ship_package(rules.sparkSession)
    usable = valid_rules(rules)
    examples = F.concat(
        _labelled(F.col("match_example"), True),
        _labelled(F.col("nomatch_example"), False),
    )
    modes = F.array(*[F.lit(m) for m in MODES])
    usable = usable.withColumn("definition", _portable_definitions(F.col("definition")))
    per_mode = usable.select("rule_name", "definition", F.explode(modes).alias("mode"), examples.alias("examples"))
    exploded = per_mode.select("rule_name", "definition", "mode", F.explode_outer("examples").alias("e"))
    judged = exploded.select(
        "rule_name",
        "mode",
        F.col("e").isNotNull().alias("has"),
        F.when(
            F.col("e").isNotNull(),
            F.call_function("regexp_like", F.col("e.value"), mode_pattern(F.col("definition"), F.col("mode")))
            != F.col("e.expect"),
        ).alias("disagrees"),
    )
    out = judged.groupBy("rule_name", "mode").agg(
        F.count(F.when(F.col("has"), 1)).alias("examples"),
        F.count(F.when(F.col("disagrees"), 1)).alias("disagreements"),
    )
    return out.withColumn("passed", F.col("disagreements") == 0)


def scan_rules(rules: list[tuple[str, str]]):
    """Column of rule names whose pattern matches a value, for ``(name, definition)`` rules."""

    def column(value: Column, mode: str = "search") -> Column:
        if not rules:
            return F.array().cast("array<string>")
        patterns = [(n, portable_boundaries(d)) for n, d in rules]
        hits = [
            F.when(value.rlike(d if mode == "search" else full_match_pattern(d)), F.lit(n)) for n, d in patterns
        ]
        return F.array_compact(F.array(*hits))

    return column


def enabled_valid_rules(rules: DataFrame) -> list[tuple[str, str]]:
    """``(rule_name, definition)`` of enabled, valid rules; rules are configuration read on the driver.

    Enabled rules with an unusable definition are left out and reported in a warning.
    """
    checked = definition_check(rules.where(F.col("enabled")))
    broken = checked.where(~F.col("valid")).select("rule_name", "error").collect()
    if broken:
        LOG.warning("rules left out of the scan: %s", "; ".join(f"{r['rule_name']}: {r['error']}" for r in broken))
    usable = valid_rules(rules.where(F.col("enabled"))).select("rule_name", "definition")
    return sorted((r["rule_name"], r["definition"]) for r in usable.collect())


def rule_scan(cells: DataFrame, rules: list[tuple[str, str]], mode: str = "search") -> DataFrame:
    """Per column and rule with a hit: matching cells, non-null cells and their ratio.

    Each column's distinct values are matched once and weighted by their
    count; non-null values also emit a counting entry, as in the profiles.
    """
    if mode not in MODES:
        raise ValueError("mode is 'search' or 'full'")
    fired = scan_rules(rules)(F.col("string_value"), mode)
    entries = F.concat(fired, F.array(F.lit(None).cast("string")))
    distinct = (
        cells.where(F.col("string_value").isNotNull())
        .groupBy(*KEY, "string_value")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    exploded = distinct.select(*KEY, "w", F.explode_outer(entries).alias("rule_name"))
    counts = exploded.groupBy(*KEY, "rule_name").agg(F.sum("w").alias("n"))
    w = Window.partitionBy(*KEY)
    counts = counts.withColumn("value_count", F.max(F.when(F.col("rule_name").isNull(), F.col("n"))).over(w))
    return counts.where(F.col("rule_name").isNotNull()).select(
        *KEY,
        "rule_name",
        F.col("n").alias("match_count"),
        "value_count",
        (F.col("n") / F.col("value_count")).alias("match_rate"),
    )
