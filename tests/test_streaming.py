"""Streaming jobs replayed from files equal the batch reports over the same
lines, survive a restart from their checkpoint, and re-running a committed
micro-batch changes nothing."""

import os
import tempfile
import time

from pyspark.sql import functions as F
from shopstream.operators import ads
from shopstream.streaming.ads import AdClickStream, static_plans
from shopstream.streaming.dau import DailyActiveUserStream
from shopstream.streaming.state import BATCH_ID as BATCH_ID_COL
from tests.compare import rows_of

DAY = 1_762_732_800_000  # 2025-11-10 00:00:00 UTC


def same_rows(a, b):
    cols = a.columns
    return rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def click(ts, user, ad="1", area="X", city="c"):
    return f"{ts},{area},{city},{user},{ad}"


def built_click_lines():
    """Clicks made up for the test (one deliberately malformed line): the bot 'b'
    crosses threshold 3 in batch 1 of the day, and one of its early clicks
    arrives late (after its later clicks)."""
    b = DAY
    rows = [click(b + 10, "b"), click(b + 20, "b"),             # batch 0: 2
            click(b + 3010, "b"), click(b + 3020, "b"),         # batch 1: 4 -> ban at 1
            click(b + 6010, "b", ad="2"),                       # blocked
            click(b + 10, "u"), click(b + 6020, "u", ad="2", city="d"),
            "garbage", click(b + 86_400_000, "u", ad="3", area="Y"),
            click(b + 3030, "b")]                               # late, batch 1
    return rows


def test_ad_stream_equals_batch_with_late_lines_and_retractions(spark):
    lines = spark.createDataFrame(list(enumerate(built_click_lines())),
                                  "arrival_seq BIGINT, value STRING")
    state = tempfile.mkdtemp(prefix="adstream-")
    engine = AdClickStream(state, threshold=3)
    # Micro-batches: the early clicks first, the late one last.
    cuts = [(0, 4), (4, 9), (9, 10)]
    for i, (lo, hi) in enumerate(cuts):
        engine.process(lines.where((F.col("arrival_seq") >= lo) & (F.col("arrival_seq") < hi)), i)
    parsed = ads.parse_ad_clicks(lines)
    gated = ads.gate_clicks(parsed, 3)
    by_city = ads.clicks_by_city(ads.accepted_clicks(gated))
    assert same_rows(engine.totals(spark), by_city)
    assert same_rows(engine.ban_table(spark), ads.ban_batches(parsed, 3))
    ranked = ads.top_ads(ads.clicks_by_area(by_city), 3)
    assert same_rows(engine.ranking_rows(spark), ranked)
    assert same_rows(engine.ranking_table(spark), ads.top_ads_json(ranked))
    # Re-running the last micro-batch changes no stored value.
    engine.process(lines.where(F.col("arrival_seq") >= 9), 2)
    assert same_rows(engine.totals(spark), by_city)
    assert engine.rejects.read(spark).count() == 1


def test_ad_stream_on_table_lines_with_bans(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "ad_click_lines.parquet"))
    # Compacting every second micro-batch exercises snapshots and their clean-up.
    engine = AdClickStream(tempfile.mkdtemp(prefix="adstream-"), threshold=20, compact_every=2)
    chunked = lines.withColumn("c", F.pmod(F.xxhash64("arrival_seq"), F.lit(5)))
    for i in range(5):
        engine.process(chunked.where(F.col("c") == i).drop("c"), i)
    engine.process(chunked.where(F.col("c") == 3).drop("c"), 3)  # retry after a compaction
    engine.process(chunked.where(F.col("c") == 4).drop("c"), 4)
    assert set().union(*engine.clicks.snapshots(spark).values()) == {1, 3}
    assert engine.clicks.read_log(spark, 0).count() == 0  # removed once covered
    parsed = ads.parse_ad_clicks(lines)
    gated = ads.gate_clicks(parsed, 20)
    bans = ads.ban_batches(parsed, 20)
    assert bans.count() > 0
    assert same_rows(engine.ban_table(spark), bans)
    assert same_rows(engine.totals(spark), ads.clicks_by_city(ads.accepted_clicks(gated)))
    accepted = ads.accepted_clicks(gated)
    newest = accepted.agg(F.max("ts")).first()[0]
    assert same_rows(engine.final_last_hour(spark),
                     ads.clicks_last_hour(accepted, newest // 6000 * 6000))


def _drop_file(spark, df, folder, name, order):
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    stamp = time.time() - 1000 + order
    for f in files:
        os.utime(f, (stamp, stamp))


def launch(seq_ts, uid, mid="m"):
    return f'{{"type":"startup","mid":"{mid}","uid":"{uid}","ts":{seq_ts}}}'


def test_dau_stream_takes_a_backlog_interval_by_interval(spark, tmp_path):
    # Launch lines made up for the test; each user's earliest launch arrives in a later interval.
    values = [launch(DAY + 5000, "a"), launch(DAY + 4000, "a"), launch(DAY + 1000, "a"), launch(DAY + 9000, "b"),
              launch(DAY + 2000, "b"), launch(DAY + 3000, "c")]
    lines = spark.createDataFrame(list(enumerate(values)), "arrival_seq BIGINT, value STRING")
    single, backlog = DailyActiveUserStream(str(tmp_path / "a")), DailyActiveUserStream(str(tmp_path / "b"), interval_lines=2)
    for number in range(3):
        single.process(lines.where(F.floor(F.col("arrival_seq") / 2) == number), number)
    backlog.process(lines, 0)
    assert same_rows(backlog.table(spark), single.table(spark))
    assert {r.uid: r.ts - DAY for r in backlog.table(spark).collect()} == {"a": 4000, "b": 9000, "c": 3000}


def test_sliding_publication_with_bounded_state(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "ad_click_lines.parquet"))
    engine = AdClickStream(tempfile.mkdtemp(prefix="adslide-"), threshold=20)
    # Arrival order, in four micro-batches: late lines come with later batches.
    lo, hi = lines.agg(F.min("arrival_seq"), F.max("arrival_seq")).first()
    width = (hi - lo) // 4 + 1
    for i in range(4):
        engine.process(lines.where((F.col("arrival_seq") >= lo + i * width)
                                   & (F.col("arrival_seq") < lo + (i + 1) * width)), i)
    accepted = ads.accepted_clicks(ads.gate_clicks(ads.parse_ad_clicks(lines), 20))
    newest = accepted.agg(F.max("ts")).first()[0]
    expected = ads.clicks_last_hour(accepted, newest // 6000 * 6000)
    assert same_rows(engine.latest_publication(spark), expected)
    # The window state holds only the last hour, far less than all clicks.
    snapshots = engine.window_state.read(spark)
    assert snapshots.select(BATCH_ID_COL).distinct().count() <= 2
    assert snapshots.where(f"{BATCH_ID_COL} = 3").count() < engine.clicks.read(spark).count() / 10


def test_late_ban_moves_the_last_hour_back(spark):
    # Clicks made up for the test: 'b' has the newest click until late lines ban it earlier.
    hour = 3_600_000
    values = [click(DAY + 50_000, "u"), click(DAY + 3 * hour, "b"),
              *[click(DAY + 1000 + i, "b") for i in range(4)]]
    lines = spark.createDataFrame(list(enumerate(values)), "arrival_seq BIGINT, value STRING")
    engine = AdClickStream(tempfile.mkdtemp(prefix="adback-"), threshold=3)
    engine.process(lines.where("arrival_seq < 2"), 0)
    assert engine.latest_publication(spark).count() == 0  # nothing in the hour before b's click
    engine.process(lines.where("arrival_seq >= 2"), 1)
    accepted = ads.accepted_clicks(ads.gate_clicks(ads.parse_ad_clicks(lines), 3))
    expected = ads.clicks_last_hour(accepted, DAY + 48_000)
    assert expected.count() == 1
    assert same_rows(engine.latest_publication(spark), expected)
    assert same_rows(engine.final_last_hour(spark), expected)


def test_clicks_beyond_the_calendar_are_counted(spark):
    # Made up for the test: the time fits a bigint, but no date has it.
    values = [click(9 * 10 ** 17, "u"), click(DAY, "u"), click(9 * 10 ** 17 + 1, "v")]
    lines = spark.createDataFrame(list(enumerate(values)), "arrival_seq BIGINT, value STRING")
    engine = AdClickStream(tempfile.mkdtemp(prefix="adundated-"), threshold=3)
    for i in range(3):
        engine.process(lines.where(F.col("arrival_seq") == i), i)
    by_city = ads.clicks_by_city(ads.gate_clicks(ads.parse_ad_clicks(lines), 3))
    counts = {r.day: r.click_count for r in engine.totals(spark).collect()}
    assert counts == {None: 2, "2025-11-10": 1} == {r.day: r.click_count for r in by_city.collect()}
    assert {r.day for r in engine.ranking_table(spark).collect()} == {None, "2025-11-10"}


def test_empty_micro_batches_change_nothing(spark):
    lines = spark.createDataFrame(list(enumerate(built_click_lines())),
                                  "arrival_seq BIGINT, value STRING")
    empty = lines.limit(0)
    engine = AdClickStream(tempfile.mkdtemp(prefix="adempty-"), threshold=3)
    engine.process(empty, 0)
    engine.process(lines, 1)
    engine.process(empty, 2)
    parsed = ads.parse_ad_clicks(lines)
    by_city = ads.clicks_by_city(ads.accepted_clicks(ads.gate_clicks(parsed, 3)))
    assert same_rows(engine.totals(spark), by_city)
    job = DailyActiveUserStream(tempfile.mkdtemp(prefix="dauempty-"))
    job.process(empty, 0)
    assert job.table(spark).count() == 0


def state_files(folder):
    return [f for _, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]


def test_a_backlog_in_one_file_is_parsed_by_several_tasks(spark):
    seen = []
    own = spark.newSession()  # The wrapper changes settings of the session it runs in.
    lines = own.range(50_000).selectExpr("id AS arrival_seq", "'x' AS value").coalesce(1)
    static_plans(lambda found, _: seen.append((found.rdd.getNumPartitions(), found.count())), spark)(lines, 0)
    assert seen[0][0] >= 4 and seen[0][1] == 50_000


def test_few_totals_take_one_state_file_a_day(spark):
    """Clicks made up for the test: 2,000 users, 50 ads and 20 cities on two days."""
    rows = [(n, click(DAY + n % 2 * 86_400_000 + n, f"u{n}", ad=str(n % 50), city=f"c{n % 20}")) for n in range(2000)]
    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.enabled", "false")  # As in a stream's micro-batches.
    lines = own.createDataFrame(rows, "arrival_seq BIGINT, value STRING")
    work = tempfile.mkdtemp(prefix="adtotals-")
    engine = AdClickStream(work)
    engine.process(lines, 0)
    assert same_rows(engine.totals(own), ads.clicks_by_city(ads.gate_clicks(ads.parse_ad_clicks(lines))))
    assert len(state_files(f"{work}/city_totals")) == len(state_files(f"{work}/rankings")) == 2
    assert len(state_files(f"{work}/window_state")) == 1


def test_a_micro_batch_reads_each_line_once(spark):
    """The clicks and the malformed line are made up for the test."""
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    source = spark.sparkContext.parallelize(list(enumerate(built_click_lines())), 2).map(seen)
    lines = spark.createDataFrame(source, "arrival_seq BIGINT, value STRING")
    engine = AdClickStream(tempfile.mkdtemp(prefix="adonce-"), threshold=3)
    engine.process(lines, 0)
    assert read.value == len(built_click_lines())
    assert same_rows(engine.totals(spark), ads.clicks_by_city(ads.accepted_clicks(ads.gate_clicks(ads.parse_ad_clicks(lines), 3))))
    assert engine.rejects.read(spark).count() == 1


def test_a_micro_batch_that_moves_bans_takes_few_jobs(spark):
    """Clicks made up for the test: the earlier ones come last and ban 'b' earlier."""
    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.enabled", "false")  # As in a stream's micro-batches.
    rows = [(n, click(DAY + (9 - n) * 3000, "b")) for n in range(10)]
    lines = own.createDataFrame(rows, "arrival_seq BIGINT, value STRING")
    engine = AdClickStream(tempfile.mkdtemp(prefix="adjobs-"), threshold=3, publish_last_hour=False)
    engine.process(lines.where("arrival_seq < 5"), 0)
    context = own.sparkContext
    context.setJobGroup("moved bans", "")
    engine.process(lines.where("arrival_seq >= 5"), 1)
    context.setJobGroup("other", "")
    assert [tuple(r) for r in engine.ban_table(own).collect()] == [("b", DAY // 3000 + 3)]
    assert [r.click_count for r in engine.totals(own).collect()] == [4]
    assert len(context.statusTracker().getJobIdsForGroup("moved bans")) <= 16


def test_clicks_of_many_tasks_take_one_state_file_a_day(spark):
    """Clicks made up for the test: 2,000 users on five days, parsed by eight tasks."""
    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.enabled", "false")  # As in a stream's micro-batches.
    value = F.format_string("%d,X,c,u%d,1", F.lit(DAY) + F.col("id") % 5 * 86_400_000, F.col("id"))
    work = tempfile.mkdtemp(prefix="adbyday-")
    engine = AdClickStream(work, publish_last_hour=False)
    engine.process(own.range(0, 2000, 1, 8).select(F.col("id").alias("arrival_seq"), value.alias("value")), 0)
    assert {r.click_count for r in engine.totals(own).collect()} == {400}
    assert len(state_files(f"{work}/clicks")) == 5
