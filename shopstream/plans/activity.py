"""Daily-active-user jobs over the table of stamped launch lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators import activity
from shopstream.operators.intake import STARTUP_TOPIC
from shopstream.session import job_folder, path_join
from shopstream.sinks.bulk import write_bulk_documents
from shopstream.sinks.files import write_intake_outputs, write_partitioned
from shopstream.sources.tables import read_table

DEFAULT_DATE = "2025-11-10"


def launch_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed launch rows with day, hour and minute labels."""
    return activity.parse_launches(read_table(spark, root, "launch_lines"))


def launch_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Launch lines that cannot be used."""
    return activity.launch_rejects(read_table(spark, root, "launch_lines"))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Each user's earliest launch of each day."""
    return activity.daily_active_users(launch_parse(spark, root))


def dau_count(spark: SparkSession, root: str, day: str = DEFAULT_DATE) -> DataFrame:
    """Number of daily active users on one date."""
    return activity.dau_count(daily_active_users(spark, root), day)


def dau_by_hour(spark: SparkSession, root: str, day: str = DEFAULT_DATE) -> DataFrame:
    """Daily active users of one date by hour of first launch."""
    return activity.dau_by_hour(activity.first_launch_hours(launch_parse(spark, root)), day)


def dau_vs_previous_day(spark: SparkSession, root: str, day: str = DEFAULT_DATE) -> DataFrame:
    """Hourly DAU of a date beside the day before."""
    return activity.dau_vs_previous_day(activity.first_launch_hours(launch_parse(spark, root)), day)


def dau_by_day(spark: SparkSession, root: str) -> DataFrame:
    """DAU for every date."""
    return activity.dau_by_day(daily_active_users(spark, root))


def launch_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users of each first day who launch again later, by days since then."""
    return activity.launch_retention(launch_parse(spark, root))


def approx_dau_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated DAU per date."""
    return activity.approx_dau_by_day(launch_parse(spark, root))


def dau_index_documents(spark: SparkSession, root: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Write the DAU rows as bulk-load files partitioned by date; return the documents.

    Document ids are derived from the key, so a retried export replaces
    rather than duplicates (the partitions written are overwritten).
    """
    docs = activity.dau_documents(daily_active_users(spark, root))
    out_dir = out_dir or path_join(job_folder(spark, "dau_index"), "documents")
    write_bulk_documents(docs, out_dir, "doc_id", "document", partition_by="log_date")
    return docs


def app_log_to_dau(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Take in the raw app logs, store each user's first launch per day, and report by hour.

    Under ``out_dir`` stand the intake's archive, topics and rejects, the launches that cannot
    be used, and ``first_launches``, partitioned by ``log_date``; a second run replaces all.
    The report, 24 rows for each stored date, is answered from that last table alone.
    """
    out_dir = out_dir or job_folder(spark, "app_log_to_dau")
    lines = write_intake_outputs(read_table(spark, root, "app_log_raw"), out_dir)
    launches = lines.where(F.col("topic") == STARTUP_TOPIC).select("arrival_seq", F.col("line").alias("value"))
    classified = activity.classify_launch_lines(launches).persist(StorageLevel.DISK_ONLY)
    try:
        write_partitioned(classified.where("reason IS NOT NULL").select("arrival_seq", "value", "reason"),
                          path_join(out_dir, "launch_rejects"), [])
        firsts = activity.daily_active_users(classified.where("reason IS NULL").select(*activity.LAUNCH_COLUMNS))
        write_partitioned(firsts, path_join(out_dir, "first_launches"), ["log_date"])
    finally:
        classified.unpersist()
    stored = spark.read.schema(schemas.struct_of(schemas.STARTUP_LOG)).parquet(path_join(out_dir, "first_launches"))
    return activity.hourly_report(stored)
