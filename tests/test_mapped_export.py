"""A retailer's export through a column mapping: refusals, set-aside rows, both forms of time."""

from datetime import datetime

import pytest

from basketry.sources.mapped_export import MAPPING, UnreadableExport, check_mapping, import_export
from basketry.sources.store import TableStore

HEAD = "Hour,SKU,Note,Shopper,Receipt no.,Units,Sold on\n"


def load(spark, workdir, text, **options):
    (workdir / "export.csv").write_text(text)
    store = TableStore(spark, str(workdir / "store"))
    return {(r.order_id, r.product_id): tuple(r)[2:] for r in import_export(spark, str(workdir / "export.csv"), store, **options).collect()}, store


def test_rows_are_added_up_or_set_aside(spark, workdir):
    text = HEAD + "9,5,x,1,100,2,31.01.2026\n9,5,,1,100,3,31.01.2026\n0,6,,1,100,1,31.01.2026\n" \
                  "24,5,,1,101,1,31.01.2026\n9,5,,1,102,1,31.02.2026\n9,,,1,103,1,01.02.2026\n"
    found, store = load(spark, workdir, text)
    assert found == {(100, 5): (1, datetime(2026, 1, 31, 9), 5, 2), (100, 6): (1, datetime(2026, 1, 31), 1, 1)}
    counts = {r.measure: r.row_count for r in store.table("report_mapped_import").collect()}
    assert counts == {"export_rows": 6, "unreadable_rows": 3, "pairs_on_several_rows": 1}
    assert '"Sold on":"31.02.2026"' in "".join(r.source for r in store.table("unreadable_rows").collect())
    with pytest.raises(UnreadableExport):
        load(spark, workdir, text + "x,x,x,x,x,x,x\n")
    assert store.table("transactions").count() == 2


def test_a_timestamp_stands_in_for_date_and_hour(spark, workdir):
    mapping = {"id": "order_id", "who": "customer_id", "what": "product_id", "n": "quantity", "when": "order_timestamp"}
    found, _ = load(spark, workdir, "when,id,who,what,n\n2026-03-01 17:45:10,1,2,3,4\n", mapping=mapping)
    assert found == {(1, 3): (2, datetime(2026, 3, 1, 17), 4, 1)}


def test_bad_mappings_are_refused():
    headers = list(MAPPING)
    check_mapping(MAPPING, headers)
    for change, fault in (({"Hour": "order_date"}, "mapped 2 times"), ({"Units": "price"}, "quantity is not mapped"), ({"Colour": "quantity"}, "no column 'Colour'")):
        with pytest.raises(ValueError, match=fault):
            check_mapping(MAPPING | change, headers)
