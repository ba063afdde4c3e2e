"""A retailer's own order-line export, loaded through a mapping of its headers into canonical transactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.common import union_all
from basketry.sources.raw import CSV_READ_OPTIONS, restore_empty_texts
from basketry.sources.store import TableStore

MAPPING = {"Receipt no.": "order_id", "Shopper": "customer_id", "SKU": "product_id", "Units": "quantity",
           "Sold on": "order_date", "Hour": "order_hour"}
NUMBERS = ("order_id", "customer_id", "product_id", "quantity")


class UnreadableExport(ValueError):
    """More than half of an export's rows cannot be read with the given mapping."""


def check_mapping(mapping: Mapping[str, str], headers: list[str]) -> None:
    """Fail unless every required field is mapped once, and from a header that the file has."""
    fields = list(mapping.values())
    time = ["order_timestamp"] if "order_timestamp" in fields else ["order_date", "order_hour"]
    wanted = [*NUMBERS, *time]
    faults = [f"{f} is not mapped" for f in wanted if f not in fields]
    faults += [f"{f} is mapped {fields.count(f)} times" for f in dict.fromkeys(fields) if fields.count(f) > 1]
    faults += [f"{f} is no field" for f in fields if f not in wanted]
    faults += [f"the file has no column {h!r}" for h in mapping if h not in headers]
    if faults:
        raise ValueError("bad column mapping: " + "; ".join(faults))


def _full_hour(day: Column, hour: Column) -> Column:
    """The timestamp of a full UTC hour, whatever the session's time zone; NULL for an hour outside 0 to 23."""
    return F.when(hour.between(0, 23), F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + hour * 3600))


def read_export(spark: SparkSession, path: str, mapping: Mapping[str, str] = MAPPING, date_format: str = "dd.MM.yyyy") -> DataFrame:
    """The export's rows with typed fields, and ``source``, the row as it stands in the file (JSON).

    Fields that are empty or do not fit are NULL. The order of the file's columns and columns
    that are not mapped do not matter. ``order_timestamp`` may stand in for date and hour.
    """
    rows = restore_empty_texts(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    check_mapping(mapping, rows.columns)
    text = {field: F.trim(F.col(f"`{header}`")) for header, field in mapping.items()}
    if "order_timestamp" in text:
        time = F.try_to_timestamp(text["order_timestamp"])
        day, hour = F.to_date(time), F.hour(time)
    else:
        day = F.to_date(F.try_to_timestamp(text["order_date"], F.lit(date_format)))
        hour = text["order_hour"].try_cast("int")
    return rows.select(*[text[f].try_cast("bigint").alias(f) for f in NUMBERS], _full_hour(day, hour).alias("order_timestamp"),
                       F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), {"ignoreNullFields": "false"}).alias("source"))


def transactions(rows: DataFrame) -> DataFrame:
    """One row per order and product: quantities added up, and the number of rows they stood on."""
    return rows.groupBy("order_id", "product_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_timestamp").alias("order_timestamp"),
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("source_rows"))


def import_export(spark: SparkSession, path: str, store: TableStore, mapping: Mapping[str, str] = MAPPING,
                  date_format: str = "dd.MM.yyyy") -> DataFrame:
    """Store the export as ``transactions``, its unreadable rows in ``unreadable_rows`` and counts in ``report_mapped_import``.

    Fails, before ``transactions`` is replaced, when more than half of the rows are unreadable.
    """
    rows = store.publish("mapped_rows", read_export(spark, path, mapping, date_format))
    whole = F.lit(True)
    for c in (*NUMBERS, "order_timestamp"):
        whole = whole & F.col(c).isNotNull()
    aside = store.publish("unreadable_rows", rows.filter(~whole).select("source"))
    bad, all_rows = aside.count(), rows.count()
    if 2 * bad > all_rows:
        raise UnreadableExport(f"{bad} of {all_rows} rows cannot be read; see unreadable_rows")
    found = store.publish("transactions", transactions(rows.filter(whole)))
    counts = {"export_rows": rows, "unreadable_rows": aside, "pairs_on_several_rows": found.filter("source_rows > 1")}
    store.publish("report_mapped_import", union_all([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("measure"), "row_count")
                                                     for name, df in counts.items()]))
    return found
