"""Jobs that report on ingestion and parsing health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logkiln.jobs.workspace import load_bronze, resolve_output_dir, load_silver
from logkiln.operators.evaluation import save
from logkiln.reports import backlog, loads, parsing, timeliness
from logkiln.sources.datasets import read_dataset
from logkiln.sources.deliveries import split_delivery_lines


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and age of the parsing backlog per source."""
    return backlog.pending_backlog(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    )


def pending_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of Bronze ids that are missing from Silver."""
    return backlog.pending_id_ranges(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    )


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far parsing lagged behind ingestion for each hour."""
    return backlog.backlog_history(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    )


def audit_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the invariants of both layers, write the offending ids, and return the violation count per check."""
    findings_df = backlog.audit_findings(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    )
    return backlog.audit_totals(save(findings_df, resolve_output_dir(spark, output)))


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the ingestion history from Bronze."""
    return loads.ingest_ledger(load_bronze(spark, data_dir))


def reingested_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batches that were ingested more than once."""
    return loads.reingested_batches(load_bronze(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deliveries among pending files before they are ingested twice."""
    return loads.redelivered_files(read_dataset(spark, data_dir, "log_files"))


def envelope_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of the delivered JSON lines to show what ingestion discards."""
    return loads.envelope_key_profile(
        split_delivery_lines(read_dataset(spark, data_dir, "log_files"))
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-to-Bronze and Bronze-to-Silver latency per source."""
    return timeliness.source_freshness(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving records that are more than ten minutes behind newer records from the same source."""
    return timeliness.late_records(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    )


def parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the parse failure rate per source and day, and flag sudden changes in log format."""
    return parsing.parse_coverage(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    )


def parse_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the parse run history from Silver, and flag overlapping runs."""
    return parsing.parse_run_history(load_silver(spark, data_dir))


def unparsed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the punctuation patterns of each source's unparseable records to show which parser to write next."""
    return parsing.unparsed_shapes(load_bronze(spark, data_dir))


def ungrounded_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Silver values that do not appear in their raw record, to detect model hallucinations."""
    return parsing.ungrounded_fields(
        load_bronze(spark, data_dir), load_silver(spark, data_dir)
    )


def model_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's usable responses, and break down the rest by failure reason."""
    return parsing.model_reply_health(read_dataset(spark, data_dir, "model_replies"))


def parser_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the default regex parser on the same records."""
    return parsing.parser_agreement(
        load_bronze(spark, data_dir), read_dataset(spark, data_dir, "model_replies")
    )


def parser_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-field accuracy of the default regex parser and each model against manual labels."""
    labels_df, replies_df = (
        read_dataset(spark, data_dir, name)
        for name in ("parse_labels", "model_replies")
    )
    return parsing.parser_accuracy(load_bronze(spark, data_dir), labels_df, replies_df)


def sample_for_labelling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample unparseable records from every source for review, and write them as JSON lines that can be reingested."""
    labels_df = read_dataset(spark, data_dir, "parse_labels")
    output_dir = resolve_output_dir(spark, output)
    sampled_df = parsing.sample_for_labelling(
        load_bronze(spark, data_dir), load_silver(spark, data_dir), labels_df
    )
    sampled_df.withColumnRenamed("raw_text", "raw").write.json(output_dir)
    return spark.read.schema(sampled_df.drop("raw_text").schema).json(output_dir)
