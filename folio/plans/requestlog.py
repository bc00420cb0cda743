"""Batch jobs over the API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import requestlog
from folio.sources import tables


def throttle_events(spark: SparkSession, data_dir: str, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Every distinct logged event admitted or rejected by the per-client rate limit."""
    out = requestlog.throttle(tables.api_log(spark, data_dir), limit, window_seconds)
    return out.select("event_id", "client", "ts", "admitted")


def quota_usage(spark: SparkSession, data_dir: str, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Trailing-minute quota use and remaining quota of every admitted request."""
    decisions = requestlog.throttle(tables.api_log(spark, data_dir), limit, window_seconds)
    return requestlog.quota_usage(decisions, limit)


def endpoint_metrics(spark: SparkSession, data_dir: str, last_n: int = 1000) -> DataFrame:
    """Per-endpoint request counts and recent mean response time, plus the total."""
    events = requestlog.distinct_events(tables.api_log(spark, data_dir))
    return requestlog.endpoint_metrics(events, last_n)


# Test SQL (DuckDB) of the endpoint metrics.
ENDPOINT_METRICS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM api_log),
recent AS (
  SELECT endpoint, response_time,
         row_number() OVER (PARTITION BY endpoint ORDER BY ts DESC, event_id DESC) AS rn FROM ev
),
per AS (
  SELECT e.endpoint, e.n AS request_count, a.avg_response_time FROM
    (SELECT endpoint, count(*) AS n FROM ev GROUP BY endpoint) e
    LEFT JOIN (SELECT endpoint, avg(response_time) AS avg_response_time FROM recent WHERE rn <= 1000 GROUP BY endpoint) a
    ON a.endpoint = e.endpoint
)
SELECT endpoint, request_count, avg_response_time FROM per
UNION ALL
SELECT NULL, (SELECT count(*) FROM ev), NULL"""
