"""Re-runs and crashes leave one whole copy; only exact JSON objects are accepted."""

import os

import pytest
from pyspark.sql import functions as F

from shopstream.functions import json as js
from shopstream.operators.sales import whole_number
from shopstream.plans import activity, sales
from shopstream.session import job_folder
from shopstream.streaming.state import StateTable, latest_per_key


def lines_under(spark, folder):
    return sorted(r.value for r in spark.read.text(folder).collect())


def test_damaged_snapshot_is_not_read(spark, tmp_path):
    def table():
        return StateTable(str(tmp_path), "seen", "uid BIGINT, ts BIGINT", (), latest_per_key(["uid"], ["ts"]))

    def process(state, batch_id):
        """A micro-batch that adds ten users and then compacts the state."""
        known = {r.uid for r in state.read(spark, before=batch_id).collect()}
        state.write(spark.range(batch_id * 10, batch_id * 10 + 10).select(
            F.col("id").alias("uid"), F.lit(batch_id).alias("ts")), batch_id)
        state.compact(spark, batch_id)
        return known

    state = table()
    for batch_id in range(4):
        process(state, batch_id)
    # As after a crash in the middle of the last commit: one file of the snapshot is missing.
    folder = tmp_path / "seen_snapshots" / "batch_id=3"
    for name in [n for n in os.listdir(folder) if n.endswith(".parquet")][:1]:
        os.remove(folder / name)
    restarted = table()
    everyone = set(range(40))
    assert {r.uid for r in restarted.read(spark).collect()} == everyone
    assert process(restarted, 3) == set(range(30))
    assert {r.uid for r in restarted.read(spark).collect()} == everyone
    process(restarted, 4)
    assert {r.uid for r in table().read(spark).collect()} == set(range(50))


def test_second_export_leaves_one_copy(spark, sf001):
    for export, job in ((sales.sale_detail_export, "sale_export"), (activity.dau_index_documents, "dau_index")):
        export(spark, sf001)
        first = lines_under(spark, job_folder(spark, job))
        rows = export(spark, sf001).count()
        assert first == lines_under(spark, job_folder(spark, job)) and len(first) == 2 * rows


def test_day_without_rows_clears_its_documents(spark, sf001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    table = spark.read.parquet(f"{sf001}/sale_detail_raw.parquet")
    table.write.parquet(f"{source}/sale_detail_raw.parquet")
    sales.sale_detail_export(spark, source, out_dir=out)
    assert lines_under(spark, out)
    table.where(F.col("dt") != sales.DEFAULT_DT).write.parquet(f"{source}/later/sale_detail_raw.parquet")
    sales.sale_detail_export(spark, f"{source}/later", out_dir=out)
    assert not lines_under(spark, f"{out}/dt={sales.DEFAULT_DT}")


@pytest.mark.parametrize(("text", "accepted"), [
    ('{"a":1}', True), (' {"a":[{"b":1}]}\n', True), ('{"a":"}]"}', True), ('{"a":1} trailing', False),
    ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}] {}', False), ('{"a":1}]', False),
    ("[1]", False), ("", False), (None, False)])
def test_only_one_whole_object_is_accepted(spark, text, accepted):
    row = js.with_parsed(spark.createDataFrame([(text,)], "t string"), "t").select(js.is_object(F.col("v"))).first()
    assert row[0] is accepted


def test_repeated_member_names(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        df = js.with_parsed(spark.createDataFrame([('{"a":1,"a":2}',)], "t string"), "t")
        assert df.select(js.member_text(F.col("v"), "a")).first()[0] == "2"
    finally:
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")


def test_fractions_are_cut_not_rounded(spark):
    texts = ["25.99999999999", " -3.9999999999999 ", "7", "1e2", ".5", "x", "", "12."]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number("t", "int")).collect()
    assert [r[0] for r in found] == [25, -3, 7, 100, 0, None, None, 12]


def test_compaction_leaves_untouched_days_alone(spark, tmp_path):
    def table():
        return StateTable(str(tmp_path), "counts", "key STRING, n BIGINT, day STRING", ("day",),
                          merge=lambda df: df.groupBy("key", "day").agg(F.sum("n").alias("n")))

    def snapshots():
        return {(p.parent.name, p.name): max(f.stat().st_mtime_ns for f in p.glob("part-*"))
                for p in (tmp_path / "counts_snapshots").glob("day=*/batch_id=*")}

    state, expected = table(), {}
    days = [["d1", "d2"], ["d1"], ["d2"], ["d2", None], ["d2"], ["d3"], ["d2"], ["d2"]]
    for batch, touched in enumerate(days):
        state.write(spark.createDataFrame([("k", 1, d) for d in touched], "key string, n long, day string"), batch)
        for day in touched:
            expected[day] = expected.get(day, 0) + 1
        if batch % 2:
            earlier = snapshots()
            state.compact(spark, batch)
            later = snapshots()
            assert {day for day, made in later if made == f"batch_id={batch}"} == \
                {f"day={d or '__HIVE_DEFAULT_PARTITION__'}" for d in [*days[batch - 1], *touched]}
            assert all(later[k] == earlier[k] for k in later.keys() & earlier.keys())
        # A restarted job, and one that has not seen the last compaction finish, read the same.
        for reader in (state, table()):
            found = reader.read(spark).groupBy("day").agg(F.sum("n")).collect()
            assert dict(map(tuple, found)) == expected
            again = reader.read(spark, upto=batch).groupBy("day").agg(F.sum("n")).collect()
            assert dict(map(tuple, again)) == expected
    assert ("day=d1", "batch_id=1") in snapshots()
