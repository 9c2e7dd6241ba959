"""Shop behaviour analytics on Spark.

Batch reports over the click-stream warehouse (cohorts, top categories,
regional top products, page conversion), the ad-click gate and counters, the
daily-active-user tables, app-log intake and the sale-detail export, written
as DataFrame functions that batch jobs and Structured Streaming jobs share.
"""

__version__ = "0.1.0"
