"""Loading shop tables with their declared schema, and writing snapshots.

``load_table`` never infers types: it reads a file footer only to learn how declared columns are
stored, casts them to the declared types, and fills columns that a file lacks with the declared
default. ``write_snapshot`` writes a new Parquet directory; plain Parquet has no UPDATE or
MERGE, so every maintenance job produces the next snapshot instead of editing in place.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomcart.sources.schemas import DECLARED, TableSchema


def _default_literal(dtype: T.DataType, value) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        if not value:
            return F.array().cast(dtype)
        return F.array(*[F.lit(v) for v in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def conform(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Project ``df`` onto the declared columns, in order, with declared types and defaults.

    Casts are ANSI casts, so a value that cannot take its declared type raises instead of
    turning into NULL. Undeclared columns are dropped.
    """
    present = set(df.columns)
    return df.select(*[(F.col(c.name).cast(c.dtype) if c.name in present else _default_literal(c.dtype, c.default))
                       .alias(c.name) for c in schema.columns])


def _default_sql(default) -> str:
    if isinstance(default, list):
        return f"array({', '.join(map(_default_sql, default))})"
    return "'" + default.replace("'", "\\'") + "'" if isinstance(default, str) else str(default)


def load_table(spark: SparkSession, path: str, schema: TableSchema | str) -> DataFrame:
    """Read one stored table at ``path`` with its declared schema (see module doc)."""
    if isinstance(schema, str):
        schema = DECLARED[schema]
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    # Spark gives a column that a file lacks its "exists default", so old and new files can share a folder.
    fields = [T.StructField(c.name, stored.get(c.name, c.dtype), True, None if c.default is None else {
        "EXISTS_DEFAULT": f"CAST({_default_sql(c.default)} AS {stored.get(c.name, c.dtype).simpleString()})"})
        for c in schema.columns]
    return conform(spark.read.schema(T.StructType(fields)).parquet(path), schema)


class TableSet:
    """Named tables under one folder (``<root>/<name>.parquet``), read lazily.

    Declared tables go through :func:`load_table`; raw feeds are read as stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in DECLARED:
                self._cache[name] = load_table(self.spark, self.path(name), DECLARED[name])
            else:
                self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(place) and fs.getFileStatus(place).isDirectory())


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob ``pattern``, sorted, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return sorted(status.getPath().toString() for status in found or [])


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its _SUCCESS marker), on any file system."""
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def write_batch_once(df: DataFrame, path: str) -> bool:
    """Write one keyed batch (a checkout batch, a stream micro-batch) to ``path`` exactly once.

    A finished earlier write of the same batch is kept and nothing is written (the batch's
    rows are deterministic, so a rerun would write the same). Only an unfinished folder left by
    a failed attempt of this batch is replaced. Returns whether anything was written."""
    if is_complete(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   mode: str = "errorifexists") -> str:
    """Write ``df`` as a new Parquet snapshot directory and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_snapshots(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables of one run to ``<out_dir>/<name>`` and return them as written.

    ``out_dir`` stands for the run: a rerun keeps the tables that are finished and writes the rest."""
    for name, table in tables.items():
        write_batch_once(table, f"{out_dir}/{name}")
    return {name: spark.read.schema(table.schema).parquet(f"{out_dir}/{name}") for name, table in tables.items()}
