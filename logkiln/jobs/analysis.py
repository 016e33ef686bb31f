"""Jobs that analyze log content: messages, errors, requests and services."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logkiln.jobs.workspace import load_bronze, resolve_output_dir, load_silver
from logkiln.operators.evaluation import save
from logkiln.reports import (
    failures,
    incidents,
    messages,
    neighbours,
    requests,
    templates,
    timeliness,
)
from logkiln.reports.search import TokenIndex, search

# Default search terms: connection timeouts, excluding replays.
REQUIRED_WORDS = ("connection", "timeout")
EXCLUDED_WORDS = ("replay",)


def service_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows by service and level, with subtotals."""
    return messages.service_level_counts(load_silver(spark, data_dir))


def service_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled service names, which split a service's counts, to their canonical names."""
    return messages.service_aliases(load_silver(spark, data_dir))


def typed_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each Silver row's timestamp string into a UTC event time, and flag unparseable values."""
    return timeliness.typed_event_time(load_silver(spark, data_dir)).select(
        "id", "parsed_at", "event_time", "status"
    )


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each run of duplicate lines into a single record with a count."""
    return neighbours.collapse_repeats(load_bronze(spark, data_dir))


def stitch_stack_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline stack traces that were split across rows during ingestion."""
    return neighbours.stitch_stack_traces(load_bronze(spark, data_dir))


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the three raw lines before and after every fatal record."""
    return neighbours.error_context(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    )


def message_templates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the catalog of message templates per service."""
    return save(
        templates.message_templates(load_silver(spark, data_dir)),
        resolve_output_dir(spark, output),
    )


def top_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's five most frequent error templates."""
    return templates.top_error_templates(load_silver(spark, data_dir))


def new_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the error templates that a service first logged in the last three days."""
    return templates.new_error_templates(load_silver(spark, data_dir))


def template_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge templates that differ in a single word, so that one log statement is counted once."""
    return templates.template_families(load_silver(spark, data_dir))


def message_attributes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the key=value attributes of all messages as a table, and return their profile per service."""
    attributes_df = save(
        messages.extract_attributes(load_silver(spark, data_dir)),
        resolve_output_dir(spark, output),
    )
    return messages.profile_attributes(attributes_df)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's median and tail durations."""
    return messages.duration_quantiles(load_silver(spark, data_dir))


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent exact messages (heavy hitters) as candidates for suppression."""
    return messages.frequent_messages(load_silver(spark, data_dir))


def search_logs(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = REQUIRED_WORDS,
    excluded: Sequence[str] = EXCLUDED_WORDS,
) -> DataFrame:
    """Search all messages by keyword, and return each match with its raw record and source."""
    return search(
        load_bronze(spark, data_dir), load_silver(spark, data_dir), required, excluded
    )


def build_token_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index of all messages, and return its vocabulary."""
    return (
        TokenIndex(spark, resolve_output_dir(spark, output))
        .build(load_silver(spark, data_dir))
        .vocabulary()
    )


def request_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each request across services, and return its path, duration and errors."""
    return requests.request_traces(load_silver(spark, data_dir))


def request_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retry or follow-up request to its root request."""
    return requests.request_roots(load_silver(spark, data_dir))


def approx_distinct_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write request sketches per service and day, and use them to estimate distinct request counts."""
    sketches_df = save(
        requests.request_sketches(load_silver(spark, data_dir)),
        resolve_output_dir(spark, output),
    )
    return requests.estimate_requests(sketches_df)


def sample_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sample of Silver with all failed requests and 10% of the rest, and list the sampled rows."""
    sampled_df = save(
        requests.sample_requests(load_silver(spark, data_dir)),
        resolve_output_dir(spark, output),
    )
    return sampled_df.select("id", "parsed_at", "request_id", "weight")


def hourly_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's hourly error rate, and flag spikes relative to the previous day."""
    return incidents.hourly_error_spikes(load_silver(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each service's errors into bursts."""
    return incidents.error_bursts(load_silver(spark, data_dir))


def service_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each service's logs."""
    return incidents.service_silences(load_silver(spark, data_dir))


def cofailing_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an error in one service is followed within ten seconds by an error in another."""
    return incidents.cofailing_services(load_silver(spark, data_dir))


def errors_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error rates across each service's releases."""
    return incidents.errors_by_release(load_silver(spark, data_dir))


def service_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the call graph from the logs, and find the services that each service's failures can propagate to."""
    return incidents.service_blast_radius(load_silver(spark, data_dir))


def correlate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group concurrent error bursts in services that call each other into incidents, and identify each origin."""
    return incidents.correlate_incidents(load_silver(spark, data_dir))


def explain_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of services and attributes with unusually high request failure rates."""
    return failures.explain_failed_requests(load_silver(spark, data_dir))


def fill_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unparseable event times from adjacent records, so reports do not have to skip those rows."""
    return timeliness.fill_event_times(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    )
