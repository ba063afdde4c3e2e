"""Streams with a history per order equal a batch over the same rows, whatever file a row arrives in."""

import random
from datetime import datetime, timedelta

import pytest

from basketry.sources.raw import RAW_SCHEMAS
from basketry.streaming import replay, tracking

START = datetime(2026, 3, 2)
CORRECTED = tracking.CORRECTED


def deliver(spark, folder, rows, schema, track):
    """Land rows file by file; after each file, start the stream anew on its checkpoint."""
    for batch in sorted({r[-2] for r in rows}):
        spark.createDataFrame([r for r in rows if r[-2] == batch], schema).coalesce(1).write.mode("append").parquet(folder)
        track(replay.read_order_stream(spark, folder, schema, files_per_trigger=None, fmt="parquet"))


def order_rows(seed, n=300, files=4, hours=60):
    """Order feed rows with resends, repeats, late rows and NULLs, made up for the test."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        at = START + timedelta(minutes=rng.randrange(hours * 60))
        batch = min(files, 1 + int((at - START) / timedelta(hours=hours / files))) if rng.random() < 0.8 else rng.randrange(1, files + 1)
        rows.append((rng.randrange(n // 3), 7, rng.choice(["prior", None]), 1, rng.choice([1, 2, None]), 9, rng.choice([1.0, 10.0]), rng.choice([None, 2, 10]), 1, 1, batch, at))
    return rows + rows[:20]


def brute_corrections(rows):
    out, first = set(), lambda values: [(v is not None, v) for v in values]
    for order in {r[0] for r in rows}:
        versions = {}
        for r in sorted((r for r in rows if r[0] == order), key=lambda r: (r[-1], -r[-2], first(r[1:10]))):
            versions.setdefault(r[-1], r[1:10])
        times = sorted(versions)
        for before, at in zip(times, times[1:]):
            changed = tuple(c for c, x, y in zip(CORRECTED, versions[before], versions[at]) if x != y)
            if changed:
                out.add((order, at, before, changed))
    return out


@pytest.mark.parametrize("shuffled", [False, True])
def test_corrections_do_not_depend_on_the_file(spark, workdir, shuffled):
    rows = order_rows(1)
    sent = [(*r[:10], random.Random(i).randrange(1, 4), r[11]) for i, r in enumerate(rows)] if shuffled else rows
    log = str(workdir / "log")
    deliver(spark, str(workdir / "files"), sent, RAW_SCHEMAS["order_feed"], lambda s: tracking.track_corrections(s, log, str(workdir / "ckpt")))
    found = [(r.order_id, r.received_at, r.previous_received_at, tuple(r.changed_columns)) for r in tracking.corrections(spark.read.parquet(log)).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_corrections(sent)


def test_hourly_intake_sets_late_rows_aside(spark, workdir):
    rows = order_rows(2)
    files, counted, arrived = (str(workdir / n) for n in ("files", "counted", "arrived"))

    def track(stream):
        tracking.track_intake(stream, counted, str(workdir / "a"))
        tracking.track_arrivals(stream, arrived, str(workdir / "b"))

    deliver(spark, files, rows, RAW_SCHEMAS["order_feed"], track)
    want = {}
    for r in rows:
        hour = r[-1].replace(minute=0)
        newest = max((x[-1] for x in rows if x[-2] < r[-2]), default=None)
        late = newest is not None and hour + timedelta(hours=2) <= newest
        got = want.setdefault(hour, [0, set(), 0])
        got[2 if late else 0] += 1
        if not late:
            got[1].add(r[0])
    found = {r.window_start: (r.row_count, r.order_count, r.late_row_count) for r in
             tracking.hourly_intake(spark.read.parquet(counted), spark.read.parquet(arrived)).collect()}
    assert found == {h: (n, len(orders), late) for h, (n, orders, late) in want.items()}
    assert sum(v[2] for v in found.values()) > 0


def test_completeness_counts_lines_within_the_hour(spark, workdir):
    rng, orders = random.Random(3), order_rows(3, n=120)
    lines = []
    for r in orders[:110]:
        for k in range(1, rng.randrange(1, 6)):
            lines.append((r[0], k, rng.randrange(5), rng.randrange(1, 5), r[-1] + timedelta(minutes=rng.choice([-5, 0, 30, 60, 61]))))
    lines += lines[:9] + [(9999, 1, 1, 2, START)]
    log, folders = str(workdir / "log"), [str(workdir / n) for n in ("orders", "lines")]
    schemas = [RAW_SCHEMAS["order_feed"], RAW_SCHEMAS["order_feed_lines"]]
    for batch in (1, 2, 3, 4):
        for folder, schema, rows in zip(folders, schemas, (orders, lines)):
            spark.createDataFrame([r for r in rows if r[-2] == batch], schema).coalesce(1).write.mode("append").parquet(folder)
        streams = [replay.read_order_stream(spark, f, s, files_per_trigger=None, fmt="parquet") for f, s in zip(folders, schemas)]
        tracking.track_completeness(*streams, log, str(workdir / "ckpt"))
    want = {}
    for order in {r[0] for r in orders}:
        first = min(r[-1] for r in orders if r[0] == order)
        expected = max((r[7] for r in orders if r[0] == order and r[7] is not None), default=None)
        got = len({(n, p) for o, n, p, _, at in lines if o == order and first <= at <= first + timedelta(hours=1)})
        want[order] = (first, expected, got, None if expected is None else got >= expected)
    found, alone = tracking.completeness(spark.read.parquet(log))
    assert {r.order_id: tuple(r)[1:] for r in found.collect()} == want
    assert [tuple(r) for r in alone.filter("order_id = 9999").collect()] == [(9999, 1)]
