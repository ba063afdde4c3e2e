"""Column expressions and small DataFrame patterns shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Short weekday names for order_dow 0..6; 0 is Sunday.
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# Upper hour bounds of the overnight, morning, afternoon and evening dayparts;
# every other hour (NULL included) is late evening.
DAYPART_BOUNDS = (6, 12, 17, 21)
DAYPART_NAMES = ("overnight", "morning", "afternoon", "evening", "late_evening")


def day_name(dow: Column | str) -> Column:
    """Short weekday name for 0..6, NULL for any other value or NULL."""
    dow = F.col(dow) if isinstance(dow, str) else dow
    expr = None
    for code, name in enumerate(DAY_NAMES):
        expr = (F.when(dow == code, F.lit(name)) if expr is None
                else expr.when(dow == code, F.lit(name)))
    return expr.otherwise(F.lit(None).cast("string"))


def daypart(hour: Column | str, bounds: Sequence[int] = DAYPART_BOUNDS) -> Column:
    """Daypart label of an hour; hours past the last bound and NULL are late evening."""
    if len(bounds) != len(DAYPART_NAMES) - 1:
        raise ValueError(f"need {len(DAYPART_NAMES) - 1} bounds, got {len(bounds)}")
    hour = F.col(hour) if isinstance(hour, str) else hour
    expr = F.when(hour < bounds[0], F.lit(DAYPART_NAMES[0]))
    for bound, name in zip(bounds[1:], DAYPART_NAMES[1:-1]):
        expr = expr.when(hour < bound, F.lit(name))
    return expr.otherwise(F.lit(DAYPART_NAMES[-1]))


def utc_date(time: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_hour(time: Column) -> Column:
    """The UTC hour of a timestamp, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(time) / 3600), F.lit(24)).cast("int")


def utc_weekday(time: Column) -> Column:
    """The UTC weekday of a timestamp, 0 is Sunday."""
    return (F.dayofweek(utc_date(time)) - 1).cast("int")


def smallest_row_per_key(df: DataFrame, key: str | Sequence[str],
                         order_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key: the smallest by ``order_cols`` (ascending, NULL first).

    ``min`` over a struct compares field by field with NULL first, and being a
    declarative aggregate it combines map-side before the shuffle, so a key
    with many copies never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_row")
    return (df.groupBy(*keys).agg(packed)
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order_cols]))


def null_safe_full_join(left: DataFrame, right: DataFrame,
                        keys: Sequence[str]) -> DataFrame:
    """Full outer join on keys that match when equal or both NULL; keys are merged."""
    lk = left.select(*[F.col(c) for c in left.columns])
    rk = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                        for c in right.columns])
    cond = None
    for k in keys:
        c = lk[k].eqNullSafe(rk[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = lk.join(rk, cond, "full")
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*[F.coalesce(lk[k], rk[f"_r_{k}"]).alias(k) for k in keys],
                         *rest)


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          rank_col: str | None = "rank") -> DataFrame:
    """The first k rows in ``order``, with a 1-based rank column.

    The limit is applied before numbering, so Spark plans a distributed
    top-k (TakeOrderedAndProject) and the window only sees k rows.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(rank_col), *head.columns)


def metric_rows(one_row: DataFrame, name_col: str = "metric_name",
                value_col: str = "metric_value") -> DataFrame:
    """Turn a one-row frame of numeric columns into long ``(name, value)`` rows."""
    cols = one_row.columns
    wide = one_row.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot([], cols, name_col, value_col)


def count_rows(df: DataFrame, label: str, name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """One row ``(label, number of rows)``, kept lazy so several can be unioned."""
    return df.agg(F.count(F.lit(1)).alias(count_col)).select(
        F.lit(label).alias(name_col), F.col(count_col))


# Largest side, in rows and in bytes of its columns, that joins broadcast
# after a size check.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` when it is proven small, else leave it to a shuffle join.

    The planner cannot size a side that comes out of outer joins or
    aggregates (it multiplies the inputs' sizes), so the check measures it:
    one pass over at most ``max_rows + 1`` rows counts them and adds up
    their bytes (8 per fixed-width value, the length of each string).
    """
    width = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("string", "binary"):
            width.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(8))
        else:
            width.append(F.lit(8))
    row_bytes = width[0]
    for w in width[1:]:
        row_bytes = row_bytes + w
    sized = (df.limit(max_rows + 1)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b"))
             .first())
    small = sized.n <= max_rows and (sized.b or 0) <= max_bytes
    return F.broadcast(df) if small else df


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Stored order lines take three to eight bytes each, so Spark's usual 128 MB of a file are tens of millions of
# rows, which no task can group or sort in memory. These sizes keep a task to a few million.
TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
              "spark.sql.shuffle.partitions": "1000"}


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Run the jobs of the block in tasks of a few million rows; what the session sets itself stays as it is."""
    ours = {key: value for key, value in TASK_SIZES.items() if spark.conf.get(key, None) is None}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)
