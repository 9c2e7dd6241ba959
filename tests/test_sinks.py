"""Sinks: re-running an export or an upsert replaces rather than duplicates,
loads keep table definitions, and a failed load leaves the old table."""

import glob
import json
import os
import tempfile
from datetime import date, timedelta

import pytest

from shopstream.functions.keys import colon_key, split_colon_key
from shopstream.plans import activity, sales, warehouse
from shopstream.sinks.keyed import KeyedTable
from shopstream.sinks.tables import check_schema, truncate_and_load
from shopstream import schemas


def read_bulk(folder):
    pairs = []
    for path in sorted(glob.glob(os.path.join(folder, "**", "*.txt"), recursive=True)):
        with open(path, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert len(lines) % 2 == 0
        for action, doc in zip(lines[::2], lines[1::2]):
            pairs.append((json.loads(action)["index"]["_id"], json.loads(doc)))
    return pairs


def test_sale_export_rerun_replaces_its_day(spark, sf001):
    out = tempfile.mkdtemp(prefix="sale-export-")
    rows = sales.sale_detail_export(spark, sf001, out_dir=out).count()
    sales.sale_detail_export(spark, sf001, out_dir=out)
    docs = read_bulk(out)
    assert len(docs) == rows
    assert all(doc_id.startswith("2025-11-09_") for doc_id, _ in docs)
    partitions = [d for d in os.listdir(out) if not d.startswith(("_", "."))]
    assert partitions == ["dt=2025-11-09"]


def test_dau_export_documents_partitioned_by_day(spark, sf001):
    out = tempfile.mkdtemp(prefix="dau-export-")
    docs = activity.dau_index_documents(spark, sf001, out_dir=out)
    written = read_bulk(out)
    assert len(written) == docs.count()
    assert len({doc_id for doc_id, _ in written}) == len(written)
    doc_id, doc = written[0]
    assert doc_id == f"{doc['logDate']}_{doc['uid']}"
    assert any(name.startswith("log_date=") for name in os.listdir(out))


def test_keyed_table_upsert_idempotent(spark):
    table = KeyedTable(os.path.join(tempfile.mkdtemp(), "t"), ["k"], "k STRING, v BIGINT")
    ddl = "k STRING, v BIGINT"
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], ddl), 0)
    updates = spark.createDataFrame([("b", 5), ("c", 7)], ddl)
    table.upsert(updates, 1)
    table.upsert(updates, 1)
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 1), ("b", 5), ("c", 7)]
    assert sorted(map(tuple, table.read(spark, before=1).collect())) == [("a", 1), ("b", 2)]


def test_truncate_and_load_keeps_definition(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_test")
    schema = schemas.struct_of("k STRING, v BIGINT")
    path = os.path.join(tempfile.mkdtemp(), "tbl")
    truncate_and_load(spark.createDataFrame([("a", 1)], "k STRING, v BIGINT"),
                      "sink_test.kv", schema, path)
    truncate_and_load(spark.createDataFrame([("b", 2), ("c", 3)], "k STRING, v BIGINT"),
                      "sink_test.kv", schema, path)
    assert sorted(map(tuple, spark.table("sink_test.kv").collect())) == [("b", 2), ("c", 3)]
    assert spark.table("sink_test.kv").schema == schema


def test_schema_check_rejects_missing_or_retyped_columns(spark):
    schema = schemas.struct_of("a BIGINT, b STRING")
    ok = check_schema(spark.createDataFrame([(1, "x", 2)], "a BIGINT, b STRING, c INT"), schema, "t")
    assert ok.columns == ["a", "b"]
    with pytest.raises(ValueError, match="missing column b"):
        check_schema(spark.createDataFrame([(1,)], "a BIGINT"), schema, "t")
    with pytest.raises(ValueError, match="a is int"):
        check_schema(spark.createDataFrame([(1, "x")], "a INT, b STRING"), schema, "t")


def test_warehouse_load_failure_keeps_earlier_version(spark, sf001):
    location = tempfile.mkdtemp(prefix="wh-")
    first = warehouse.warehouse_table_load(spark, sf001, database="wh_test", location=location)
    counts = {r.table_name: r.rows for r in first.collect()}
    bad_root = tempfile.mkdtemp(prefix="bad-root-")
    for name in warehouse.WAREHOUSE_TABLES:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "city_info":
            df = df.drop("area").limit(3)
        df.write.parquet(os.path.join(bad_root, f"{name}.parquet"))
    with pytest.raises(ValueError, match="city_info: missing column area"):
        warehouse.warehouse_table_load(spark, bad_root, database="wh_test", location=location)
    assert spark.table("wh_test.city_info").count() == counts["city_info"]


def test_colon_keys_round_trip_last_part(spark):
    df = spark.createDataFrame([("2025-11-10", "X", "Port:Lanner")], "d STRING, a STRING, c STRING")
    keyed = df.select(colon_key("d", "a", "c").alias("k"))
    back = keyed.select(*[p.alias(f"p{i}") for i, p in enumerate(split_colon_key("k", 3))]).first()
    assert tuple(back) == ("2025-11-10", "X", "Port:Lanner")


def test_offline_report_run_stores_tables_under_one_run_id(spark, sf001):
    from shopstream.plans import offline

    location = tempfile.mkdtemp(prefix="reports-")
    first = warehouse.offline_report_run(spark, sf001, task_id="run-a", with_sessions=True,
                                         location=location)
    rows = sorted(map(tuple, first.collect()))
    again = warehouse.offline_report_run(spark, sf001, task_id="run-a", with_sessions=True,
                                         location=location)
    assert sorted(map(tuple, again.collect())) == rows and len(rows) == 10
    sessions = spark.table(f"{warehouse.REPORT_DATABASE}.category_top10_session_count")
    expected = offline.top_category_sessions(spark, sf001, task_id="run-a")
    assert sorted(map(tuple, sessions.collect())) == sorted(map(tuple, expected.collect()))
    area = spark.table(f"{warehouse.REPORT_DATABASE}.area_hotproduct_top3")
    assert area.count() == offline.area_top_products(spark, sf001).count()
    assert {r.task_id for r in sessions.select("task_id").distinct().collect()} == {"run-a"}


def test_nightly_run_leaves_one_copy_that_other_sessions_read(spark, sf001, tmp_path):
    from shopstream.plans import offline
    from shopstream.sinks.tables import attach_tables

    location = str(tmp_path / "warehouse")

    def files():
        return sorted(p.parent.name for p in (tmp_path / "warehouse").rglob("part-*.parquet"))

    def run():
        return sorted(map(tuple, warehouse.warehouse_report_run(
            spark, sf001, task_id="n1", database="nightly_test", location=location).collect()), key=str)

    rows, stored = run(), files()
    assert run() == rows and files() == stored
    expected = [("n1", "category", None, r.category_id, r.rank_no, r.click_count)
                for r in offline.top_categories(spark, sf001).collect()]
    expected += [("n1", "session", r.category_id, r.session_id, r.rank_no, r.click_count)
                 for r in offline.top_category_sessions(spark, sf001).collect()]
    expected += [("n1", "page_flow", str(r.from_page), str(r.to_page), None, r.moves)
                 for r in offline.page_flow_conversion(spark, sf001).collect()]
    expected += [("n1", "area_product", r.area, str(r.product_id), r.rank_no, r.click_count)
                 for r in offline.area_top_products(spark, sf001).collect()]
    assert rows == sorted(expected, key=str)
    other = spark.newSession()
    assert other.table("nightly_test.nightly_page_flow").columns[:3] == ["from_page", "to_page", "moves"]
    attach_tables(other, "attached_test", location, ["nightly_categories"])
    assert other.table("attached_test.nightly_categories").count() == 10


def test_app_logs_to_stored_daily_users(spark, sf001, tmp_path):
    from shopstream.plans import activity

    out = str(tmp_path / "job")
    rows = [sorted(map(tuple, activity.app_log_to_dau(spark, sf001, out).collect())) for _ in range(2)]
    assert rows[0] == rows[1]
    firsts = spark.read.parquet(f"{out}/first_launches").selectExpr("CAST(log_date AS string) day", "log_hour", "uid").collect()
    assert len({(r.day, r.uid) for r in firsts}) == len(firsts) > 0
    days = sorted({r.day for r in firsts})
    assert [(r[0], r[1]) for r in rows[0]] == [(d, f"{h:02}") for d in days for h in range(24)]
    dau = {(day, hour): n for day, hour, n, _, _ in rows[0]}
    for day, hour, n, so_far, previous in rows[0]:
        assert n == sum(r.day == day and int(r.log_hour) == int(hour) for r in firsts)
        assert so_far == sum(dau[day, f"{h:02}"] for h in range(int(hour) + 1))
        before = (date.fromisoformat(day) - timedelta(days=1)).isoformat()
        assert previous == dau.get((before, hour), 0)


def test_keyed_table_treats_null_as_a_key_and_compacts(spark, tmp_path):
    ddl = "day STRING, k STRING, v BIGINT"
    table = KeyedTable(str(tmp_path), ["day", "k"], ddl, ("day",), compact_every=2)
    for number in range(5):
        table.upsert(spark.createDataFrame([(None, None, number), ("d", str(number), number)], ddl), number)
    expected = {(None, None, 4), *[("d", str(n), n) for n in range(5)]}
    assert set(map(tuple, table.read(spark).collect())) == expected
    # Another process finds the same.
    assert set(map(tuple, KeyedTable(str(tmp_path), ["day", "k"], ddl, ("day",)).read(spark).collect())) == expected


def test_keyed_table_goes_by_version_whatever_the_order(spark, tmp_path):
    ddl = "k BIGINT, v STRING, position BIGINT"
    rows = [(1, "new", 1), (1, "paid", 2), (2, None, 9), (2, "new", 5), (1, "paid", 2)]
    for name, order in (("a", rows), ("b", rows[::-1])):
        table = KeyedTable(str(tmp_path / name), ["k"], ddl, version="position", compact_every=2)
        for number, row in enumerate(order):
            table.upsert(spark.createDataFrame([row], ddl), number)
        assert sorted(map(tuple, table.read(spark).collect())) == [(1, "paid", 2), (2, None, 9)]
