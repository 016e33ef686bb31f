"""Backfill scheduled parse runs that have not been executed."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.functions.times import HOUR, floor_time, timestamp_literal
from logkiln.operators.evaluation import with_column_evaluated_once, materialize
from logkiln.operators.id_sets import IdSet
from logkiln.operators.running import with_running_aggregates
from logkiln.parsers import ModelClient, ModelParser, Parser, select_parser
from logkiln.parsers.registry import BUILT_IN_NAMES
from logkiln.plans.promote import promote
from logkiln.store.warehouse import Warehouse

RUNS_PER_PASS = 256

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The number of rows `added`, the stored `rows`, and the runs `refused` because of an unknown parser name."""

    added: int
    rows: DataFrame
    refused: DataFrame


def resolve_runs(schedule: DataFrame) -> DataFrame:
    """Resolve each run's parser name to a `parser` (null if unknown) and the `model` it would call."""
    parser = model = F.lit(None).cast("string")
    for name in BUILT_IN_NAMES:
        built_in_parser = select_parser(name)
        name_matches = F.col("parser_name").eqNullSafe(name)
        parser = F.when(name_matches, built_in_parser.name).otherwise(parser)
        if isinstance(built_in_parser, ModelParser):
            model = F.when(
                name_matches, F.coalesce("model", F.lit(built_in_parser.model))
            ).otherwise(model)
    return schedule.select(
        "run_id", "run_at", "parser_name", parser.alias("parser"), model.alias("model")
    )


def preview_runs(schedule: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the resolved runs with `due_rows`, the number of `pending` rows ingested at or before each run."""
    runs = resolve_runs(schedule)
    load_counts = materialize(
        pending.groupBy(F.expr("ingested_at AS run_at")).count()
    ).frame
    # Loads have a null run id and nulls sort first, so loads precede runs with the same timestamp.
    timeline = runs.unionByName(load_counts, allowMissingColumns=True)
    running_totals = with_running_aggregates(
        timeline,
        [],
        [floor_time("run_at", HOUR)],
        ["run_at", "run_id"],
        due=("sum", "count"),
    )
    return running_totals.filter("run_id IS NOT NULL").selectExpr(
        *runs.columns, "coalesce(due, 0) AS due_rows"
    )


def run_backfill(
    warehouse: Warehouse,
    schedule: DataFrame,
    client: ModelClient | None = None,
    runs_per_pass: int = RUNS_PER_PASS,
) -> BackfillResult:
    """Backfill Silver as if the runs (`run_id`, `run_at`, `parser_name`, `model`) had executed in order.

    Each run processes the pending rows ingested at or before its run time; a model run only promotes the rows the
    model returns a result for. Adds a `run_id` column to Silver. Up to `runs_per_pass` runs share a single pass over
    the pending rows, instead of one pass per run.
    """
    resolved_runs = resolve_runs(schedule)
    runs = _iter_accepted_runs(resolved_runs)
    silver = warehouse.init().silver
    silver.add_columns(StructType().add("run_id", "long"))
    added, rows = 0, silver.empty_load().frame
    while run_batch := list(islice(runs, runs_per_pass)):
        result = promote(warehouse, _FirstMatchingRunParser(run_batch, client))
        added = added + result.added
        rows = rows.union(result.rows)
    return BackfillResult(added, rows, resolved_runs.filter("parser IS NULL"))


def _iter_accepted_runs(resolved_runs: DataFrame) -> Iterator[Row]:
    for run in resolved_runs.orderBy("run_at", "run_id").toLocalIterator():
        if run.parser is None:
            log.warning(
                "refused run %d, which names the unknown parser %r",
                run.run_id,
                run.parser_name,
            )
        else:
            yield run


class _FirstMatchingRunParser(Parser):
    """Assigns each record to the first eligible run in the ordered `runs` that returns a result for it.

    A model that returns no result for a record returns none in later runs either. Only each model's first eligible
    run therefore matters, and only if it precedes the first eligible regex run, which accepts every record. Models
    are called in rounds, so a record handled by an earlier model is never sent to a later one.
    """

    name = "scheduled runs"

    def __init__(self, runs: Sequence[Row], client: ModelClient | None) -> None:
        self._runs = runs
        self._parsers = {
            run.model: select_parser(run.parser_name, run.model, client) for run in runs
        }

    def parse(self, records: DataFrame) -> DataFrame:
        index_exprs = {
            model: f"_turns[{index}]"
            for index, model in enumerate(dict.fromkeys([None, *self._parsers]))
        }
        indexed_df = with_column_evaluated_once(
            records,
            "_turns",
            F.expr(f"array({', '.join(map(self._first_due, index_exprs))})"),
        )
        models = [model for model in index_exprs if model is not None]
        # A model's round for a record is the number of models that run before it, or null if the regex runs first.
        rank_exprs = [
            " + ".join(
                f"int({other} < {index_exprs[model]})" for other in index_exprs.values()
            )
            for model in models
        ]
        round_exprs = [
            f"if({index_exprs[model]} < {index_exprs[None]}, {rank}, NULL)"
            for model, rank in zip(models, rank_exprs)
        ]
        model_rounds = (
            indexed_df.selectExpr(
                f"posexplode(array({', '.join(round_exprs)})) AS (model, round)"
            )
            .dropna()
            .distinct()
        )

        round_results, remaining_df = [], indexed_df
        for _, round_group in groupby(
            sorted(model_rounds.collect(), key=itemgetter("round")), itemgetter("round")
        ):
            model_results = [
                self._parsers[models[model_index]]
                .parse(remaining_df.filter(f"{round_exprs[model_index]} = {round_no}"))
                .withColumn("_turn", F.expr(index_exprs[models[model_index]]))
                for model_index, round_no in round_group
            ]
            round_results.append(
                materialize(
                    reduce(DataFrame.unionByName, model_results).drop("raw_text")
                ).frame
            )
            remaining_df = IdSet(round_results[-1]).drop(remaining_df)
        regex_input = remaining_df.withColumn(
            "_turn", F.expr(index_exprs[None])
        ).filter(f"_turn < {len(self._runs)}")
        run_id = F.expr(
            f"array({', '.join(f'{run.run_id}L' for run in self._runs)})[_turn]"
        )
        regex_result = select_parser().parse(regex_input).drop("raw_text")
        return reduce(DataFrame.unionByName, round_results, regex_result).withColumn(
            "run_id", run_id
        )

    def _first_due(self, model: str | None) -> str:
        """Build SQL for the index of the model's first run at or after `ingested_at`, or the run count if none exists."""
        cases = [
            f"WHEN ingested_at <= {timestamp_literal(run.run_at)} THEN {index}"
            for index, run in enumerate(self._runs)
            if run.model == model
        ]
        return f"CASE {' '.join(cases)} WHEN true THEN {len(self._runs)} END"
