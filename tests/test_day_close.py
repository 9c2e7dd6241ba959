"""The stream of daily click counts against a replay of the lines one by one."""

import random
from collections import Counter

import pytest

from shopstream.streaming.day_close import AdDayCloseStream

HOUR = 3_600_000
DAY = 24 * HOUR


def counted(lines, lateness):
    """Clicks on time and late by (day, ad), for days that closed."""
    reached, on_time, late = None, Counter(), Counter()
    for ts, ad in lines:
        if reached is not None and reached >= (ts // DAY + 1) * DAY + lateness:
            late[ts // DAY, ad] += 1
        else:
            on_time[ts // DAY, ad] += 1
        reached = ts if reached is None else max(reached, ts)
    return {k: (on_time[k], late[k]) for k in on_time | late if reached >= (k[0] + 1) * DAY + lateness}


def run(spark, folder, lines, cuts, lateness, repeat=False):
    table = [(n, f"{ts},X,c,u,{ad}") for n, (ts, ad) in enumerate(lines)]
    for number, (first, last) in enumerate(zip([0, *cuts], [*cuts, len(lines)], strict=True)):
        # One deliberately malformed line in every micro-batch.
        batch = spark.createDataFrame([*table[first:last], (-1 - number, "not a click")], "arrival_seq long, value string")
        for _ in range(1 + repeat):
            # A new job each time, as after a restart.
            AdDayCloseStream(str(folder), lateness).process(batch, number)
    job = AdDayCloseStream(str(folder), lateness)
    assert job.rejects.read(spark).count() == len(cuts) + 1
    return job, number


@pytest.mark.parametrize("cuts,repeat", [([], False), ([20, 21, 21, 60], True)])
def test_days_close_by_arrival_wherever_batches_end(spark, tmp_path, cuts, repeat):
    draw = random.Random(3)
    # Time moves on by about an hour a click; every fifth click is up to two days old.
    lines = [(n * HOUR - (draw.randrange(2 * DAY) if n % 5 == 0 else 0), str(draw.randrange(2))) for n in range(-10, 90)]
    late = []
    for lateness in (0, 5 * HOUR):
        job, last = run(spark, tmp_path / str(lateness), lines, cuts, lateness, repeat)
        found = {(r.day, r.ad_id): (r.click_count, r.late_count) for r in job.closed_days(spark).collect()}
        expected = counted(lines, lateness)
        assert sorted(found.values()) == sorted(expected.values()) and len(found) == len(expected)
        late.append(sum(v[1] for v in found.values()))
        # Published days have left the state.
        open_days = {r.day for r in job.open_counts(spark, last).collect()}
        assert open_days and not open_days & {day for day, _ in found}
    assert late[0] >= late[1] > 0


def test_extreme_times_and_no_clicks(spark, tmp_path):
    job, _ = run(spark, tmp_path / "none", [], [0], HOUR)
    assert job.closed_days(spark).count() == 0
    lines = [(-(1 << 63), "1"), (0, "1"), ((1 << 63) - 1, "1"), (0, "1")]
    job, _ = run(spark, tmp_path / "far", lines, [2], HOUR)
    assert {r.day: (r.click_count, r.late_count) for r in job.closed_days(spark).collect()} == {None: (1, 0), "1970-01-01": (1, 1)}
