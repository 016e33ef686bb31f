"""Registry of the reports that depend only on the Bronze and Silver layers, keyed by name."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame

from logkiln.reports import (
    backlog,
    incidents,
    loads,
    messages,
    neighbours,
    parsing,
    requests,
    templates,
    timeliness,
)
from logkiln.reports.failures import explain_failed_requests
from logkiln.store.warehouse import Warehouse

LAYER_REPORTS = {
    report.__name__: report
    for report in (
        backlog.pending_backlog,
        backlog.pending_id_ranges,
        backlog.backlog_history,
        loads.ingest_ledger,
        loads.reingested_batches,
        timeliness.typed_event_time,
        timeliness.source_freshness,
        timeliness.late_records,
        timeliness.fill_event_times,
        parsing.parse_coverage,
        parsing.parse_run_history,
        parsing.unparsed_shapes,
        parsing.ungrounded_fields,
        neighbours.collapse_repeats,
        neighbours.stitch_stack_traces,
        neighbours.error_context,
        messages.service_level_counts,
        messages.service_aliases,
        messages.extract_attributes,
        messages.duration_quantiles,
        messages.frequent_messages,
        templates.message_templates,
        templates.top_error_templates,
        templates.new_error_templates,
        templates.template_families,
        requests.request_traces,
        requests.request_roots,
        requests.sample_requests,
        incidents.hourly_error_spikes,
        incidents.error_bursts,
        incidents.service_silences,
        incidents.cofailing_services,
        incidents.errors_by_release,
        incidents.service_blast_radius,
        incidents.correlate_incidents,
        explain_failed_requests,
    )
}


def run_report(name: str, warehouse: Warehouse) -> DataFrame:
    """Run the named report with its default settings, passing the layers its signature declares."""
    report = LAYER_REPORTS[name]
    layers = {"bronze": warehouse.bronze, "silver": warehouse.silver}
    return report(
        **{
            layer: layers[layer].read()
            for layer in layers.keys() & inspect.signature(report).parameters
        }
    )
