"""Raw inputs: their fixed schemas, typed readers and the input audit.

Raw tables arrive as Parquet (``<root>/<name>.parquet``) or as headed CSV.
Either way each column is cast to its declared type with ``try_cast`` so a
value that does not fit becomes NULL instead of failing the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from basketry.functions.common import union_all

ORDER_COLUMNS = ("order_id bigint, user_id bigint, eval_set string, order_number int, "
                 "order_dow int, order_hour_of_day int, days_since_prior_order double")
LINE_COLUMNS = "order_id bigint, product_id bigint, add_to_cart_order int, reordered int"

# Declared schemas of every raw input, by table name.
RAW_SCHEMAS: dict[str, str] = {
    "shop_orders": ORDER_COLUMNS,
    "order_products_prior": LINE_COLUMNS,
    "order_products_train": LINE_COLUMNS,
    "products": "product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    "aisles": "aisle_id bigint, aisle string",
    "departments": "department_id bigint, department string",
    "order_feed": (ORDER_COLUMNS + ", basket_size bigint, reordered_item_count bigint, "
                   "distinct_department_count bigint, batch_id int, received_at timestamp"),
    "order_feed_lines": ("order_id bigint, line_number int, product_id bigint, batch_id int, "
                         "received_at timestamp"),
    "order_times": "order_id bigint, placed_at timestamp",
    "stage_timings": "query_name string, run_stage string, seconds double, measured_at timestamp",
    "glossary": "term string, lane string, meaning string, usage string",
}

# The six inputs of the batch pipeline, in ingest order.
CORE_INPUTS = ("shop_orders", "order_products_prior", "order_products_train",
               "products", "aisles", "departments")

# Lookup tables that a user sample copies whole.
LOOKUP_INPUTS = ("products", "aisles", "departments")

# Schema of the replayed order files: the order columns and three order measures.
FEED_FILE_SCHEMA = (ORDER_COLUMNS + ", basket_size bigint, reordered_item_count bigint, "
                    "distinct_department_count bigint")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Quotes inside quoted fields are doubled, and white space and line breaks belong to the value. NULL is
# a field with nothing in it and an empty text a pair of quotes, so what is written reads back unchanged.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# The reader takes its mark for NULL for a value like any other, so both marks must be none that a text has.
_EMPTY = "\x00empty\x00"
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\x00null\x00", "emptyValue": _EMPTY}


def restore_empty_texts(rows: DataFrame) -> DataFrame:
    """Turn the reader's mark for a pair of quotes into the empty text it stands for."""
    return rows.select(*[F.when(F.col(f"`{n}`") == _EMPTY, F.lit("")).otherwise(F.col(f"`{n}`")).alias(n) if kind == "string" else F.col(f"`{n}`")
                         for n, kind in rows.dtypes])


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the declared columns in order, each ``try_cast`` to its declared type.

    A value that does not fit becomes NULL; a declared column that is absent is an error.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError("missing columns: " + ", ".join(missing))
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw Parquet input with its declared schema."""
    return conform(spark.read.parquet(input_path(root, name)), schema_of(name))


def read_typed_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read headed CSV with a fixed schema; bad fields become NULL.

    Quotes inside quoted fields are doubled, so the escape character is the
    quote itself; the reader binds columns by position, like the schema.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return restore_empty_texts(spark.read.schema(schema).option("mode", "PERMISSIVE").options(**CSV_READ_OPTIONS).csv(path))


def files_fingerprint(spark: SparkSession, root: str, names: Sequence[str]) -> str:
    """Hash of the path, size and time of every file of the named inputs."""
    files = union_all([spark.read.format("binaryFile").load(input_path(root, n)).select("path", "modificationTime", "length") for n in names])
    row = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")).alias("h")).first()
    return f"{row.n}-{row.h}"


def input_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def audit_inputs(spark: SparkSession, root: str,
                 required: Sequence[str] = CORE_INPUTS) -> DataFrame:
    """One row per required input: ``file_name, present, path, row_count``.

    Counts are computed in one job over the present inputs.  When any input is
    absent the rows are still computed, then a ``FileNotFoundError`` names
    every absent input.
    """
    present = {name: input_exists(spark, input_path(root, name)) for name in required}
    rows = []
    for name in required:
        path = input_path(root, name)
        if present[name]:
            rows.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                        .select(F.lit(name).alias("file_name"), F.lit(True).alias("present"),
                                F.lit(path).alias("path"), F.col("row_count")))
        else:
            rows.append(spark.range(1).select(
                F.lit(name).alias("file_name"), F.lit(False).alias("present"),
                F.lit(path).alias("path"), F.lit(None).cast("bigint").alias("row_count")))
    report = union_all(rows)
    missing = [n for n in required if not present[n]]
    if missing:
        report.collect()
        raise FileNotFoundError("missing raw inputs: " + ", ".join(missing))
    return report


def require_inputs(spark: SparkSession, root: str,
                   required: Sequence[str] = CORE_INPUTS) -> None:
    """Fail with one message naming every absent input."""
    missing = [n for n in required if not input_exists(spark, input_path(root, n))]
    if missing:
        raise FileNotFoundError("missing raw inputs: " + ", ".join(missing))
