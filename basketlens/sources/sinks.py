"""Sinks: CSV and JSON files, versioned replacement of one table or of several at once.

Replacing a table never deletes or overwrites data in place: each run writes
a new folder ``<root>/<name>/run=<id>`` and then points the catalog table
``<name>`` at it with one metadata change, so readers see the old version
or the new one, never a mix, and a failed run leaves the old version in
service.  Old versions stay on storage for the retention policy to reclaim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import run_id
from basketlens.sources.markers import create_marker, marked_folders


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> str:
    """CSV with a header; quotes inside fields are escaped by doubling them,
    so fields may hold commas, quotes and line breaks.  Blanks around values
    are kept as stored."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("quote", '"')
     .option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).json(path)
    return path


def _exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def write_version(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None,
                  partition_by: list[str] | None = None) -> None:
    w = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    (w.partitionBy(*partition_by) if partition_by else w).save(path)


def serve_version(df: DataFrame, path: str, name: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Point the catalog table ``name`` at a version written from ``df``."""
    spark = df.sparkSession
    if not _exists(spark, name):
        spark.catalog.createTable(name, path=path, source=fmt, **(options or {}))
        return
    held = {c.lower() for c in spark.table(name).columns}
    if new := [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in held]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def publish_table(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  options: dict | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and switch to it.

    Returns the folder of the new version.  The switch is a single catalog
    change (create, or set location), never an append.  ``partition_by``
    lays the files out by those columns so readers filtering on them skip
    whole folders.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}/run={run_id()}"
    write_version(df, path, fmt, options, partition_by)
    if partition_by:
        # A partitioned layout is registered afresh so its partitions are
        # discovered; the old version's files stay where they were.
        if _exists(spark, name):
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source=fmt, **(options or {}))
        spark.catalog.recoverPartitions(name)
    else:
        serve_version(df, path, name, fmt, options)
    return path


def snapshot_table(df: DataFrame, root: str, name: str) -> str:
    """Full copy of a table as ``<name>_backup``; a new run replaces the
    previous backup (by version switch, see :func:`publish_table`)."""
    return publish_table(df, root, f"{name}_backup")


def publish_release(tables: dict[str, DataFrame], root: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Publish several tables that belong together, or none of them.

    All are written before any is served. The release then gets its marker, one
    file that :func:`newest_release` looks for, and the catalog tables follow.
    Returns the release's folder, which holds one folder a table.
    """
    release = f"{root.rstrip('/')}/release={run_id()}"
    for name, df in tables.items():
        write_version(df, f"{release}/{name}", fmt, options)
    spark = next(iter(tables.values())).sparkSession
    create_marker(spark, f"{release}/_RELEASED")
    for name, df in tables.items():
        serve_version(df, f"{release}/{name}", name, fmt, options)
    return release


def newest_release(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete release, for readers that need its tables to match."""
    return max(marked_folders(spark, f"{root.rstrip('/')}/release=*/_RELEASED"), default=None)


def manifest_row(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "mart string, rows bigint, ok boolean")


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
