"""Resolve ``catalog.schema.table`` patterns against Spark's catalogs.

A folder of parquet files can be mounted as a schema: each file becomes an
external table of Spark's session catalog, and the folder's tables are then
listed and read like any other catalog table. A mounted schema may carry a
catalog name of its own choosing (for example ``local``), which is what the
reports show in ``table_catalog``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from piilens.session import ensure_database

LOG = logging.getLogger(__name__)
ALIAS_CONF = "piilens.catalog.alias."
SCHEMA_CONF = "piilens.schema.catalog."
MOUNT_CONF = "piilens.mount."
#: Table property of mounted tables, the only ones that mounting may replace.
MOUNTED = "piilens.mounted"
SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True, order=True)
class TableRef:
    """One resolved table: the names reports show and the name Spark reads."""

    catalog: str
    schema: str
    table: str
    spark_catalog: str

    @property
    def qualified(self) -> str:
        return ".".join(quote(p) for p in (self.spark_catalog, self.schema, self.table))


def quote(name: str) -> str:
    """Back-quote one identifier part."""
    return "`" + name.replace("`", "``") + "`"


def mount_folder(
    spark: SparkSession,
    folder: str,
    tables: list[str],
    schema: str,
    catalog: str = "local",
) -> None:
    """Register ``<folder>/<table>.parquet`` files as external tables of ``catalog.schema``.

    Remounting a schema from another folder repoints its tables; the files
    themselves are never touched. A table of the same name that was not mounted
    here is left alone, and an error says so.
    """
    spark.conf.set(ALIAS_CONF + catalog.lower(), SESSION_CATALOG)
    spark.conf.set(SCHEMA_CONF + schema.lower(), catalog.lower())
    ensure_database(spark, schema)
    for table in tables:
        path = f"{folder.rstrip('/')}/{table}.parquet"
        key = f"{MOUNT_CONF}{schema}.{table}"
        if spark.conf.get(key, None) == path and spark.catalog.tableExists(f"{schema}.{table}"):
            continue
        name = f"{quote(SESSION_CATALOG)}.{quote(schema)}.{quote(table)}"
        if spark.catalog.tableExists(f"{schema}.{table}"):
            if MOUNTED not in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
                raise ValueError(f"{schema}.{table} exists and was not mounted from a folder; choose another schema")
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(f"{schema}.{table}", path=path, source="parquet")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{MOUNTED}' = 'true')")
        spark.conf.set(key, path)


def _conf_map(spark: SparkSession, prefix: str) -> dict[str, str]:
    return {k[len(prefix):]: v for k, v in spark.conf.getAll.items() if k.startswith(prefix)}


def _part_matches(part: str, name: str) -> bool:
    return part == "*" or part.lower() == name.lower()


def split_pattern(pattern: str) -> tuple[str, str, str]:
    parts = pattern.split(".")
    if len(parts) != 3 or not all(parts):
        raise ValueError(f"pattern must be catalog.schema.table, got {pattern!r}")
    return parts[0], parts[1], parts[2]


def resolve_tables(spark: SparkSession, pattern: str) -> list[TableRef]:
    """All catalog tables matching ``pattern``; ``*`` stands for any whole name part.

    Names compare without case. Temporary views are not tables and are skipped.
    Catalogs that the session names in its settings count before their first
    use. A pattern that matches nothing gives a warning.
    """
    cat_p, schema_p, table_p = split_pattern(pattern)
    schema_alias = _conf_map(spark, SCHEMA_CONF)
    catalogs: list[tuple[str, str]] = []
    configured = {name for name in _conf_map(spark, "spark.sql.catalog.") if "." not in name}
    for name in sorted(configured | {c.name for c in spark.catalog.listCatalogs()}):
        if _part_matches(cat_p, name):
            catalogs.append((name, name))
    for alias, target in sorted(_conf_map(spark, ALIAS_CONF).items()):
        if _part_matches(cat_p, alias):
            catalogs.append((alias, target))
    refs: set[TableRef] = set()
    for label, target in catalogs:
        for ns_row in spark.sql(f"SHOW NAMESPACES IN {quote(target)}").collect():
            ns = ns_row[0]
            if "." in ns or not _part_matches(schema_p, ns):
                continue
            # A mounted schema is listed under its own catalog name only.
            if schema_alias.get(ns.lower(), label if label == target else None) != label:
                continue
            for t in spark.sql(f"SHOW TABLES IN {quote(target)}.{quote(ns)}").collect():
                if t["isTemporary"] or not _part_matches(table_p, t["tableName"]):
                    continue
                refs.add(TableRef(label, ns, t["tableName"], target))
    if not refs:
        LOG.warning("no table matches %s", pattern)
    return sorted(refs)


def read_table(spark: SparkSession, ref: TableRef) -> DataFrame:
    return spark.table(ref.qualified)


def string_columns(schema: T.StructType) -> list[tuple[str, int]]:
    """Top-level string fields and their 0-based places among all top-level fields."""
    return [(f.name, i) for i, f in enumerate(schema.fields) if isinstance(f.dataType, T.StringType)]


INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_catalog", T.StringType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("column_position", T.IntegerType()),
    ]
)


def string_column_inventory(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per top-level string column of every table matching ``pattern``.

    Built from table metadata only, so it reads no data rows.
    """
    rows = []
    for ref in resolve_tables(spark, pattern):
        for name, pos in string_columns(read_table(spark, ref).schema):
            rows.append((ref.catalog, ref.schema, ref.table, name, pos))
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)
