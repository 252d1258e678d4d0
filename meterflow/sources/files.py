"""Parquet and CSV sources and sinks.

Reads keep the files' own schema (Parquet) or infer one (CSV). Writes always
take an explicit save mode, because Spark fails on an existing path by default
and writes a folder of part files rather than one file.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SAVE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")


class NoMatchingFiles(FileNotFoundError):
    """No file or folder matches a requested path or name pattern."""


def _check_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, got {mode!r}")
    return mode


def scan_parquet(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file, folder or glob (local or object-store URI)."""
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(*paths)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise NoMatchingFiles(f"no Parquet input matches {paths}") from exc
        raise


def scan_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Read every Parquet file of `directory` whose name matches `pattern` as one table.

    The pattern is a glob on names directly inside the folder; subfolders are
    not searched. No match raises `NoMatchingFiles`.
    """
    if "/" in pattern:
        raise ValueError(f"pattern must name entries of one folder, got {pattern!r}")
    return scan_parquet(spark, os.path.join(directory, pattern))


def _path_part(uri: str) -> str:
    """The path of a URI or plain path, with repeated slashes collapsed ('file:///a' -> '/a')."""
    path = urlparse(uri).path if "://" in uri or uri.startswith("file:") else uri
    return "/" + "/".join(p for p in path.split("/") if p)


def matching_entries(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """The entries of `directory` matching `pattern`, each a file or a Spark-written folder.

    Spark lists the files (so object stores and large folders are handled by
    its file index); each listed file is mapped back to the top-level entry
    that matched.
    """
    files = scan_files(spark, directory, pattern).inputFiles()
    base = _path_part(directory).rstrip("/") + "/"
    entries = set()
    for f in files:
        path = _path_part(f)
        rest = path[len(base) :] if path.startswith(base) else os.path.basename(path)
        entries.add(os.path.join(directory, rest.split("/", 1)[0]))
    return sorted(entries)


def write_parquet(df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()) -> str:
    """Write a Parquet dataset. Spark writes no index column; `mode` is required to replace."""
    writer = df.write.mode(_check_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV with a header row; types are inferred unless a schema is given.

    Empty cells are NULL. Text such as 'N/A' stays a string unless it is named
    as `null_value`.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    try:
        return reader.csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise NoMatchingFiles(f"no CSV input matches {path}") from exc
        raise


def write_csv(df: DataFrame, path: str, mode: str = "error", single_file: bool = False) -> str:
    """Write CSV with a header row and no index column.

    `single_file` coalesces to one part file. Use it only for small reports:
    it sends every row through one task.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(_check_mode(mode))
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
