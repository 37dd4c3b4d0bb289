"""External tables in the session catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicklake.operators.cleaning import row_counts


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _same_columns(spark: SparkSession, database: str, name: str, path: str) -> bool:
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return False
    known = [(c.name, c.dataType, c.isPartition) for c in spark.catalog.listColumns(f"{database}.{name}")]
    return known == [(f.name, f.dataType.simpleString(), False) for f in spark.read.parquet(path).schema]


def register_tables(spark: SparkSession, database: str, paths: Mapping[str, str],
                    partitioned: Iterable[str] = (), location: str | None = None,
                    schema: T.StructType | None = None) -> list[str]:
    """Register Parquet locations as external tables of ``database``; return their names.

    The database is created if missing (at ``location`` when given).  A table
    that exists with the same columns is pointed to its new path in one step, so
    readers never miss it; any other definition is dropped and recreated, which
    never deletes files of an external table.  Tables named in
    ``partitioned`` have their partition directories recovered, so every
    partition is visible.  Locations without rows need a ``schema``, shared by all
    tables and with the partition column last.  Failures raise.
    """
    db = _quote(database)
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    partitioned = set(partitioned)
    for name, path in paths.items():
        full = f"{db}.{_quote(name)}"
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        if schema is None and name not in partitioned and _same_columns(spark, database, name, path):
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{place}'")
            spark.catalog.refreshTable(f"{database}.{name}")
            continue
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        if schema is None:
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        else:
            columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema)
            by = f"PARTITIONED BY ({_quote(schema[-1].name)})" if name in partitioned else ""
            spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet {by} LOCATION '{place}'")
        if name in partitioned:
            spark.catalog.recoverPartitions(f"{database}.{name}")
    listed = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary}
    return [name for name in paths if name in listed]


def table_row_counts(spark: SparkSession, database: str, names: Iterable[str]) -> DataFrame:
    """``(table_name, rows)`` for catalog tables, counted through the catalog."""
    return row_counts({n: spark.table(f"{_quote(database)}.{_quote(n)}") for n in names})
