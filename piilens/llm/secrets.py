"""Scan texts for secrets once per distinct content and rule version.

Every text is addressed by the hash of its content. A ledger records which
rule versions have seen a content and what they found, so a later run scans
only new contents, or old ones with new rules. Findings are joined back to all
rows that hold the content. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piilens.session import materialize, scratch_path


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression; a match counts if its group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: From the BEGIN line to the next END line. Without one, to the end of the base64 lines; their breaks may be
#: written as ``\n`` or stand in quotes. Possessive repeats keep Java's stack flat on long keys.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"""|(?:(?:(?:[\s>"'+]|\\[nr])++(?:(?:Proc-Type|DEK-Info):\x20*[^\s\\]++|[A-Za-z0-9+/]{20,}+={0,2}+))++"""
    r"""(?:(?:\r?\n|\\n)[A-Za-z0-9+/]{1,19}+={0,2}+(?=[\s\\"']|\z))?+)?+)"""
)

RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    # Runs shorter than the least length can be left to the pattern: no run holds part of another.
    SecretRule("hex", r"[0-9a-f]{16,}", least=16),
    SecretRule("private_key", PRIVATE_KEY, version=2),
)

SPAN = "array<struct<start:int,rule:int,end:int>>"


def _matches(text: Column, rule: SecretRule, number: int, matched: Column) -> Column:
    """The matches of one rule in order, each with the characters between it and the one before."""
    gaps = F.when(F.size(matched) > 0, F.split(text, rule.pattern, -1))
    kept = lambda m: F.length(m if not rule.group else F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least
    return F.transform(
        matched,
        lambda m, i: F.struct(F.lit(number).alias("rule"), i.alias("place"), F.length(F.get(gaps, i)).alias("gap"),
                              F.length(m).alias("length"), kept(m).alias("kept")),
    )


def _scanned(blobs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """One row per blob with its findings; ``pending`` holds the keys of the rules to apply."""
    found = blobs.select("blob", "text", "pending", *(
        F.when(F.array_contains("pending", rule.key), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias(f"_m{i}") for i, rule in enumerate(rules)
    ))
    found = found.select("blob", "pending", F.explode_outer(F.concat(*(
        _matches(F.col("text"), rule, i, F.col(f"_m{i}")) for i, rule in enumerate(rules)
    ))).alias("m"))
    so_far = Window.partitionBy("blob", "m.rule").orderBy("m.place")
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(so_far).cast("int")
    spans = found.withColumn("end", end).select(
        "blob", "pending",
        F.when(F.col("m.kept"), F.struct((F.col("end") - F.col("m.length")).alias("start"), F.col("m.rule").alias("rule"), "end")).alias("span"),
    )
    return spans.groupBy("blob").agg(F.first("pending").alias("rules"), F.sort_array(F.collect_list("span")).alias("spans"))


def secret_findings(
    documents: DataFrame,
    ledger: str | None = None,
    rules: tuple[SecretRule, ...] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Secrets in every row's text.

    ``ledger`` is a folder that keeps what has been scanned; without one, each
    distinct text of this run is scanned once. Returns one row per input row:
    the id, ``blob`` (SHA-256 of the text) and ``spans``, an array of ``start``,
    ``rule`` (its place in ``rules``) and ``end`` in characters, end exclusive,
    ordered by start, then rule. A null text counts as empty. Rows with equal
    ids or texts are all returned; other columns are not read.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    blobs = rows.groupBy("blob").agg(F.first("text").alias("text"))
    wanted = F.array(*(F.lit(rule.key) for rule in rules))
    if known := _read_ledger(documents, ledger):
        done = known.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
        blobs = blobs.join(done, "blob", "left").withColumn("pending", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
        blobs = blobs.where(F.size("pending") > 0)
    else:
        blobs = blobs.withColumn("pending", wanted)
    path = ledger or scratch_path(spark, "secret-ledger")
    stored = F.transform("spans", lambda s: F.struct(F.get(wanted, s["rule"]).alias("rule"), s["start"].alias("start"), s["end"].alias("end")))
    _scanned(blobs, rules).select("blob", "rules", stored.alias("spans")).write.mode("append").parquet(path)

    place = F.create_map(*(x for i, rule in enumerate(rules) for x in (F.lit(rule.key), F.lit(i))))
    current = F.filter("spans", lambda s: F.array_contains(wanted, s["rule"]))
    findings = spark.read.parquet(path).select("blob", F.transform(
        current, lambda s: F.struct(s["start"].alias("start"), F.get(F.array(place[s["rule"]]), F.lit(0)).alias("rule"), s["end"].alias("end"))
    ).alias("spans")).where(F.size("spans") > 0)
    if ledger:  # a content scanned by several runs has a record from each
        findings = materialize(findings.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans")))
    return rows.select(id_col, "blob").join(findings, "blob", "left").select(
        id_col, "blob", F.coalesce("spans", F.array().cast(SPAN)).alias("spans")
    )


def _read_ledger(documents: DataFrame, ledger: str | None) -> DataFrame | None:
    """The ledger's records, or None before its first run."""
    if not ledger:
        return None
    spark = documents.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.parquet(ledger)


def without_secrets(
    documents: DataFrame, mask: str = "[SECRET]", rules: tuple[SecretRule, ...] = RULES, text_col: str = "text"
) -> DataFrame:
    """The documents, each secret in their text replaced by ``mask``; overlapping secrets become one.

    All rows and columns stay. A null text stays null.
    """
    content = documents.select(text_col).where(F.col(text_col).isNotNull())
    found = secret_findings(content.select(F.lit(0).alias("_row"), text_col), rules=rules, id_col="_row", text_col=text_col)
    found = found.where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("spans"))
    text = F.col("row")[text_col]
    pieces = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.when(
            s["start"] >= acc["at"],
            F.struct(F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)).alias("out"), s["end"].alias("at")),
        ).otherwise(F.struct(acc["out"].alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    joined = documents.select(F.struct("*").alias("row"), F.sha2(text_col, 256).alias("blob")).join(found, "blob", "left")
    masked = F.when(F.col("spans").isNull(), text).otherwise(pieces)
    return joined.select(*((masked if c == text_col else F.col("row")[c]).alias(c) for c in documents.columns))
