"""Full-scan profiles of growing tables that read only the data files added since the last run.

What a profile needs from a file is one small row per column and entity type,
and these rows add up. They are stored under the file's path, size and time of
change, so a file that was replaced counts as a new one and what was stored for
a file that is gone no longer counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import fields, is_dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piilens.operators import detectors as D
from piilens.operators.scoring import SUMMARY_SCHEMA, merged_aggregates, mergeable_aggregates, sort_summary, summary, with_denominators
from piilens.plans.profiles import score_cells
from piilens.session import materialize, path_exists
from piilens.sources.cells import KEY, melt_strings, union_all
from piilens.sources.catalog import TableRef, read_table, resolve_tables

FILE = "data_file"


def detectors_key(recognizers: Sequence[D.Recognizer]) -> str:
    """A short name for a set of detectors and their settings; results of other sets are not reused."""
    def told(value) -> str:
        if is_dataclass(value):
            return f"{type(value).__name__}({', '.join(told(getattr(value, f.name)) for f in fields(value))})"
        return getattr(value, "__qualname__", type(value).__name__) if callable(value) else repr(value)

    return sha256("\n".join(map(told, recognizers)).encode()).hexdigest()[:16]


def file_state():
    """The state of the data file that a row lies in: its path, size and time of change."""
    m = F.col("_metadata")
    return F.concat_ws("|", m["file_path"], m["file_size"].cast("string"), F.unix_micros(m["file_modification_time"]).cast("string"))


def present_files(df: DataFrame) -> dict[str, str]:
    """State and path of each data file with rows. Reads no values; Spark's driver holds the same list to plan a scan."""
    listed = df.select(file_state().alias(FILE), F.col("_metadata.file_path").alias("path")).distinct()
    return {r[FILE]: r["path"] for r in listed.collect()}


def file_cells(df: DataFrame, ref: TableRef, paths: Sequence[str]) -> DataFrame | None:
    """The cells of some of a table's data files, with the file's state. Spark opens no other file."""
    added = FILE
    while added.lower() in {c.lower() for c in df.columns}:
        added += "_"
    rows = df.where(F.col("_metadata.file_path").isin(list(paths))).select("*", F.struct(file_state().alias("state")).alias(added))
    cells = melt_strings(rows, ref, keep=[added])
    return None if cells is None else cells.select(F.col(added)["state"].alias(FILE), *KEY, "string_value")


def file_aggregates(cells: DataFrame, recognizers: Sequence[D.Recognizer]) -> DataFrame:
    """Mergeable aggregates of cells by file; each file's distinct values are scanned once."""
    values = cells.where("string_value is not null").groupBy(FILE, *KEY, "string_value").agg(F.count("*").alias("w"))
    return mergeable_aggregates(score_cells(values, recognizers), weight="w", by=[FILE])


def incremental_profile(
    spark: SparkSession, pattern: str, recognizers: Sequence[D.Recognizer], state: str, files_at_once: int = 10_000
) -> DataFrame:
    """The full-scan profile of the tables of ``pattern``, scanning only files that are new or replaced since the last run.

    ``state`` is a folder that keeps the results of each file. Files are scanned
    in groups of ``files_at_once``. A group counts once its record is written,
    after its results, so a run that stops in between leaves nothing that would
    count twice; the next run scans those files again.
    """
    detectors = detectors_key(recognizers)
    read = lambda name: spark.read.parquet(f"{state}/{name}") if path_exists(spark, f"{state}/{name}") else None
    done = read("done")
    seen = {tuple(r) for r in done.where(F.col("detectors") == detectors).select("table", FILE).collect()} if done is not None else set()
    tables, paths = {}, {}
    for ref in resolve_tables(spark, pattern):
        spark.catalog.refreshTable(ref.qualified)  # else files added since the table was first read stay unseen
        tables[ref.qualified] = ref, read_table(spark, ref)
        paths |= {(ref.qualified, file): path for file, path in present_files(tables[ref.qualified][1]).items()}
    new = sorted(paths.keys() - seen)
    for at in range(0, len(new), files_at_once):
        group, batch = new[at : at + files_at_once], uuid.uuid4().hex
        of_table = {t: [paths[t, f] for t2, f in group if t2 == t] for t in {t for t, _ in group}}
        cells = union_all(c for t, p in sorted(of_table.items()) if (c := file_cells(tables[t][1], tables[t][0], p)) is not None)
        if cells is not None:
            file_aggregates(cells, recognizers).withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{state}/results")
        record = spark.createDataFrame([(*file, detectors, batch) for file in group], f"table string, {FILE} string, detectors string, batch string")
        record.coalesce(1).write.mode("append").parquet(f"{state}/done")
    results = read("results")
    if results is None or not paths:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    counted = read("done").where(F.col("detectors") == detectors).join(
        spark.createDataFrame(list(paths), f"table string, {FILE} string"), ["table", FILE], "left_semi"
    )
    kept = results.join(counted.select(FILE, "batch").distinct(), [FILE, "batch"], "left_semi")
    return sort_summary(summary(with_denominators(materialize(merged_aggregates(kept)))))
