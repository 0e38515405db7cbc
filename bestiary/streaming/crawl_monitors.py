"""Streaming monitors for crawler logs: progress, stalls, errors and changes in the counts that sites report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.times import floor_minutes
from bestiary.operators.frames import union_all
from bestiary.operators.ordering import max_group_size, with_ordered_columns
from bestiary.plans.extraction.documents import filter_successful
from bestiary.plans.extraction.listings import (
    PAGE_ORDER,
    filter_crawl_pages,
    generation_probes,
    get_usable_pages,
)
from bestiary.sources.inputs import read_input_stream
from bestiary.sources.scratch import resolve_output_folder
from bestiary.sources.tables import BucketedTable, UpsertTable
from bestiary.streaming.consumers import Consumer, deduplicate_stream, run_consumers
from bestiary.streaming.regrouping import IncrementalAggregateTable

# Maximum gap between consecutive requests in a session. Must be at least one minute; see ``_sessionize``.
SESSION_GAP = "INTERVAL 60 SECONDS"

_COUNTS_SCHEMA = "requests bigint, failures bigint"


def _read_request_stream(
    spark: SparkSession, data_dir: str, group_col: str
) -> DataFrame:
    """Stream deduplicated document requests with per-row ``requests`` and ``failures`` counters."""
    responses = read_input_stream(spark, data_dir, "api_responses")
    requests = deduplicate_stream(
        responses.select("response_id", group_col, "fetched_at", "http_status")
    )
    return requests.selectExpr(
        group_col,
        "fetched_at",
        "1L AS requests",
        "if(http_status = 200, 0L, 1L) AS failures",
    )


def stream_fetch_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each endpoint's failure rate over ten-minute windows that slide every five minutes.

    A request fails if it times out or returns a non-200 status. Counts are stored in ``metrics/fetch_errors``.
    """
    schema = f"endpoint string, interval_start timestamp_ntz, {_COUNTS_SCHEMA}, failure_share double"
    metrics = UpsertTable(
        resolve_output_folder(spark, output) / "metrics/fetch_errors",
        schema,
        ["interval_start", "endpoint"],
    )

    def update_metrics(requests: DataFrame, batch_id: int) -> None:
        windowed_df = requests.withColumn(
            "window", F.window("fetched_at", "10 minutes", "5 minutes")
        )
        metrics.accumulate(
            windowed_df.selectExpr("*", "window.start AS interval_start"),
            batch_id,
            merge={"requests": "sum", "failures": "sum"},
            derived={"failure_share": "failures / requests"},
        )

    run_consumers(
        [
            Consumer(
                _read_request_stream(spark, data_dir, "endpoint"),
                update_metrics,
                metrics.folder,
            )
        ],
        every,
    )
    return metrics.read()


def _aggregate_by_minute(requests: DataFrame) -> DataFrame:
    intervals_df = requests.selectExpr(
        "*",
        f"{floor_minutes('fetched_at')} AS minute",
        "fetched_at AS session_start",
        "fetched_at AS session_end",
    )
    return _merge_intervals(intervals_df, "minute")


def _merge_intervals(intervals_df: DataFrame, group_col: str) -> DataFrame:
    return intervals_df.groupBy("run_id", group_col).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("failures").alias("failures"),
    )


def _sessionize(minutes: DataFrame) -> DataFrame:
    """Group each run's per-minute aggregates into sessions.

    A gap within a minute is too short to end a session, so the window only needs one row per run and
    minute, regardless of request volume.
    """
    run_window = Window.partitionBy("run_id").orderBy("minute")
    sessionized_df = (
        _merge_intervals(minutes, "minute")
        .withColumn("paused_at", F.lag("session_end").over(run_window))
        .withColumn(
            "session",
            F.expr(f"count_if(session_start > paused_at + {SESSION_GAP})").over(
                run_window
            ),
        )
    )
    return _merge_intervals(sessionized_df, "session")


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each crawl run's requests to detect stalls.

    A gap of more than a minute starts a new session, and a late request may merge two sessions. The
    ``crawl_sessions`` table stores each session's first and last request time, request count and failure count.
    """
    root = resolve_output_folder(spark, output)
    schema = f"run_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, {_COUNTS_SCHEMA}"
    sessions = IncrementalAggregateTable(
        facts=BucketedTable(
            root / "state/busy_minutes", f"{schema}, minute timestamp_ntz", "run_id"
        ),
        summarize=_aggregate_by_minute,
        derive=_sessionize,
        result=UpsertTable(
            root / "crawl_sessions", schema, ["run_id", "session_start"]
        ),
    )
    return sessions.follow(_read_request_stream(spark, data_dir, "run_id"), every)


def _aggregate_per_url(sightings: DataFrame) -> DataFrame:
    per_url = sightings.groupBy("run_id", "url")
    return per_url.agg(
        F.max("is_listed").alias("is_listed"), F.min("fetched_at").alias("fetched_at")
    )


def _compute_crawl_progress(sightings: DataFrame) -> DataFrame:
    return (
        _aggregate_per_url(sightings)
        .filter("is_listed")
        .groupBy("run_id")
        .agg(
            F.count("url").alias("listed"),
            F.count("fetched_at").alias("fetched"),
            F.max("fetched_at").alias("last_progress_at"),
        )
        .selectExpr("*", "fetched = listed AS done")
    )


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track how many listed URLs each crawl run has fetched, regardless of which log records a URL first.

    A URL is listed if it is on any usable page, and fetched once any response has status 200. In ``crawl_progress``,
    ``last_progress_at`` is when the run last fetched a new URL, and ``done`` is true when all listed URLs are fetched.
    """
    root = resolve_output_folder(spark, output)
    url_event_schema = (
        "run_id bigint, url string, is_listed boolean, fetched_at timestamp_ntz"
    )
    schema = "run_id bigint, listed bigint, fetched bigint, last_progress_at timestamp_ntz, done boolean"
    progress = IncrementalAggregateTable(
        facts=BucketedTable(root / "state/url_sightings", url_event_schema, "run_id"),
        summarize=_aggregate_per_url,
        derive=_compute_crawl_progress,
        result=UpsertTable(root / "crawl_progress", schema, ["run_id"]),
    )
    # An empty page yields a null URL, which isn't counted but ensures its run appears in the output.
    listed_df = get_usable_pages(
        filter_crawl_pages(read_input_stream(spark, data_dir, "listing_pages"))
    ).selectExpr("run_id", "explode_outer(urls) AS url", "true AS is_listed")
    fetched_df = filter_successful(
        read_input_stream(spark, data_dir, "api_responses")
    ).select("run_id", "url", "fetched_at")
    return progress.follow(union_all([listed_df, fetched_df]), every)


def _detect_count_changes(probes: DataFrame) -> DataFrame:
    lagged_df = with_ordered_columns(
        probes.distinct(),
        ["site"],
        PAGE_ORDER,
        previous={"old_count": "declared"},
        group_rows=max_group_size(probes, ["site"]),
    )
    return lagged_df.filter("declared <> old_count").selectExpr(
        "*", "fetched_at AS changed_at", "declared AS new_count"
    )


def stream_generation_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert whenever a site's reported generation count differs from its previous probe.

    Failed probes are skipped. Late probes are ordered by event time, and any alerts they invalidate are
    retracted from the ``generation_alerts`` table.
    """
    root = resolve_output_folder(spark, output)
    probe_schema = (
        "site string, fetched_at timestamp_ntz, page_id bigint, declared bigint"
    )
    schema = "page_id bigint, site string, changed_at timestamp_ntz, old_count bigint, new_count bigint"
    alerts = IncrementalAggregateTable(
        facts=BucketedTable(root / "state/generation_probes", probe_schema, "site"),
        derive=_detect_count_changes,
        result=UpsertTable(root / "generation_alerts", schema, ["site", "page_id"]),
    )
    probes = get_usable_pages(
        generation_probes(read_input_stream(spark, data_dir, "listing_pages"))
    )
    return alerts.follow(probes.select("site", *PAGE_ORDER, "declared"), every)
