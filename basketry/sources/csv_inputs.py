"""The raw inputs from headed CSV files, as a shop exports them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.common import union_all
from basketry.sources.raw import CORE_INPUTS, CSV_READ_OPTIONS, conform, restore_empty_texts, schema_of
from basketry.sources.store import TableStore


def read_csv_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six raw inputs from ``<folder>/<name>.csv`` (a file or a folder of files), typed.

    Columns are found by their header. A value that does not fit its type becomes NULL. A missing
    file or column is an error that names all that are missing; so is an input without rows.
    Values may hold line breaks, so one file is read by one task: export large inputs as many files.
    """
    found, missing = {}, []
    for name in CORE_INPUTS:
        path = f"{folder.rstrip('/')}/{name}.csv"
        try:
            rows = restore_empty_texts(spark.read.options(**CSV_READ_OPTIONS).csv(path))
        except AnalysisException:
            missing.append(path)
            continue
        absent = [f"{name}.{c}" for c in schema_of(name).names if c not in rows.columns]
        missing += absent
        if not absent:
            found[name] = conform(rows, schema_of(name))
    if missing:
        raise FileNotFoundError("missing raw inputs: " + ", ".join(missing))
    if empty := [name for name, rows in found.items() if rows.isEmpty()]:
        raise ValueError("raw inputs without rows: " + ", ".join(empty))
    return found


def _contents(name: str, rows: DataFrame) -> DataFrame:
    texts = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
    total = lambda values: sum(values, F.lit(0)).cast("bigint")
    return rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(total(F.col(c).isNull().cast("int") for c in rows.columns)), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(total(F.coalesce(F.length(c), F.lit(0)) for c in texts)), F.lit(0)).alias("text_length"),
    ).select(F.lit(name).alias("table_name"), "row_count", "null_count", "text_length")


def ingest_csv_inputs(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Store the CSV inputs as typed tables ``raw_<name>``; returns rows, NULLs and text length of each.

    All inputs are checked before any table is replaced.
    """
    inputs = read_csv_inputs(spark, folder)
    stored = store.publish_many({f"raw_{name}": rows for name, rows in inputs.items()})
    return union_all([_contents(name, stored[f"raw_{name}"]) for name in inputs])
