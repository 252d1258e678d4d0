"""Consolidating monthly trip files of different layouts into one Parquet dataset.

Files are found by a name pattern inside one folder. Files sharing a layout
are read together; layouts are then matched column by column, ignoring the
case of names, and unioned by name. Spark's union widens types (int to
bigint, bigint to double) and fills a column missing from a layout with NULL.
"""

from __future__ import annotations

import fnmatch
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow.sources.files import NoMatchingFiles, matching_entries, scan_parquet, write_parquet


# Footers that the executors read at a time for `file_schemas`.
FOOTERS_AT_ONCE = 32


def canonical_names(layouts: Sequence[Sequence[str]]) -> dict[str, str]:
    """Lower-case column name to the spelling of its first appearance (earlier layouts win)."""
    names: dict[str, str] = {}
    for columns in layouts:
        for c in columns:
            names.setdefault(c.lower(), c)
    return names


def union_layouts(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name ignoring case; types widen and absent columns are NULL."""
    if not frames:
        raise ValueError("nothing to union")
    names = canonical_names([df.columns for df in frames])
    renamed = [df.toDF(*[names[c.lower()] for c in df.columns]) for df in frames]
    out = renamed[0]
    for df in renamed[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def widened_schema(frames: Sequence[DataFrame]) -> StructType:
    """The schema `union_layouts` gives, from the plans alone (no rows are read)."""
    return union_layouts(frames).schema


def file_schemas(spark: SparkSession, entries: Sequence[str]) -> dict[str, StructType]:
    """The schema of every entry, newest name first.

    Monthly names sort by date, so the current layout leads. Spark reads each
    footer in a task of its own, many of them at a time; only the schemas come
    to the driver, and no rows are read.
    """
    ordered = sorted(entries, reverse=True)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return dict(zip(ordered, pool.map(lambda entry: scan_parquet(spark, entry).schema, ordered), strict=True))


def by_layout(schemas: dict[str, StructType]) -> list[list[str]]:
    """Entries grouped by equal column names and types, in whatever order the columns stand."""
    groups: dict[frozenset, list[str]] = {}
    for entry, schema in schemas.items():
        groups.setdefault(frozenset((f.name, f.dataType.json()) for f in schema), []).append(entry)
    return list(groups.values())


def read_layout_groups(spark: SparkSession, entries: Sequence[str]) -> list[DataFrame]:
    """One DataFrame per distinct file layout among `entries`, newest layout first."""
    schemas = file_schemas(spark, entries)
    return [scan_parquet(spark, group, schemas[group[0]]) for group in by_layout(schemas)]


def files_matching(spark: SparkSession, directory: str, patterns: Sequence[str]) -> list[str]:
    """The entries of `directory` that match any of `patterns`; raises `NoMatchingFiles` when there are none."""
    entries: list[str] = []
    for pattern in patterns:
        try:
            entries.extend(e for e in matching_entries(spark, directory, pattern) if e not in entries)
        except NoMatchingFiles:
            continue
    if not entries:
        raise NoMatchingFiles(f"no file in {directory} matches {list(patterns)}")
    return entries


def layout_report(spark: SparkSession, directory: str, patterns: Sequence[str]) -> DataFrame:
    """One row per file that would be consolidated: file, layout and missing_columns.

    Files share a layout number exactly if their column names and types are the
    same; 1 is the layout with the most columns. missing_columns are those that
    other files have and this one lacks, sorted; case does not tell names apart.
    """
    schemas = file_schemas(spark, files_matching(spark, directory, patterns))
    names = canonical_names([schema.names for schema in schemas.values()])
    layouts = sorted(by_layout(schemas), key=lambda group: -len(schemas[group[0]]))
    rows = []
    for number, group in enumerate(layouts, start=1):
        has = {c.lower() for c in schemas[group[0]].names}
        missing = sorted(name for key, name in names.items() if key not in has)
        rows += [(os.path.basename(entry), number, missing) for entry in group]
    return spark.createDataFrame(rows, "file string, layout int, missing_columns array<string>")


def consolidate(
    spark: SparkSession,
    directory: str,
    patterns: Sequence[str],
    out: str,
    mode: str = "error",
) -> DataFrame:
    """Read every file of `directory` matching any of `patterns`, reconcile layouts, write one dataset.

    Raises `NoMatchingFiles` when nothing matches, and refuses an output path
    whose name matches an input pattern inside the same folder (a rerun would
    read its own output). Returns the written dataset, read back.
    """
    same_folder = os.path.normpath(os.path.dirname(out.rstrip("/"))) == os.path.normpath(directory)
    if same_folder and any(fnmatch.fnmatch(os.path.basename(out.rstrip("/")), p) for p in patterns):
        raise ValueError(f"output {out} matches an input pattern {list(patterns)} in {directory}")
    merged = union_layouts(read_layout_groups(spark, files_matching(spark, directory, patterns)))
    write_parquet(merged, out, mode=mode)
    return spark.read.parquet(out)
