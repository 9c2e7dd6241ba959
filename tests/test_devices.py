"""Alerts on shared devices against a count at every event."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shopstream.operators.devices import shared_devices
from shopstream.sources.tables import read_table
from shopstream.streaming.devices import DeviceAlertStream, device_events

HOUR = 3_600_000


def searched(events, window, accounts):
    alerts = {}
    for mid, _, ts in sorted(events, key=lambda e: e[2]):
        users = {u for m, u, t in events if m == mid and ts - window < t <= ts}
        day = datetime.fromtimestamp(ts / 1000, timezone.utc).date().isoformat()
        if len(users) >= accounts:
            alerts.setdefault((mid, day), (ts, len(users)))
    return {(*k, *v) for k, v in alerts.items()}


@pytest.mark.parametrize("window,slot,accounts", [(24 * HOUR, 600_000, 3), (5 * HOUR, 7 * HOUR, 3), (HOUR, 1000, 2)])
def test_alerts_equal_a_search(spark, window, slot, accounts):
    draw = random.Random(4)
    # Most events are on one device; whole hours give many equal times and events just out of the window.
    events = [(draw.choice("hhhhab"), draw.choice("uvwxyz"), draw.randrange(-60, 200) * HOUR) for _ in range(120)]
    table = spark.createDataFrame(events + events[:9], "mid string, uid string, ts long")
    expected = searched(events, window, accounts)
    assert expected and set(map(tuple, shared_devices(table, window, accounts, slot).collect())) == expected


def test_three_accounts_in_one_day(spark):
    events = spark.createDataFrame([("m", u, h * HOUR) for h, u in enumerate("abac", 1)], "mid string, uid string, ts long")
    assert [tuple(r) for r in shared_devices(events).collect()] == [("m", "1970-01-01", 4 * HOUR, 3)]


def test_stream_equals_batch_in_any_order(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "app_log_raw")
    expected = shared_devices(device_events(raw), accounts=2).collect()
    part = F.pmod(F.hash("arrival_seq"), F.lit(3))
    for number in (0, 1, 1, 2):  # One micro-batch is repeated, as after a crash.
        DeviceAlertStream(str(tmp_path), accounts=2, compact_every=2).process(raw.where(part == number), number)
    found = DeviceAlertStream(str(tmp_path)).table(spark).collect()
    assert expected and sorted(found) == sorted(expected)
