"""Language model clients, backed by a live endpoint or a table of recorded replies."""

from __future__ import annotations

import json
import os
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Protocol
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.operators.id_sets import IdDifference, IdSet
from logkiln.store.warehouse import Warehouse

# Model call settings: reproducible replies of bounded length, from a local Ollama server by default.
DEFAULT_MODEL = "gemma"
TEMPERATURE = 0.0
MAX_TOKENS = 500
ENDPOINT_ENV_VAR = "OLLAMA_BASE_URL"
DEFAULT_ENDPOINT = "http://localhost:11434"

PARSE_PROMPT = (
    "You are given one application log record. Answer with a single JSON object and nothing else. Its keys are "
    "timestamp, level, service and message. Copy each value from the record, and use null for one that is absent."
)

REPLIES_TABLE = "model_replies"
REPLY_SCHEMA = "call_id bigint, log_id bigint, model string, reply string, error string"


class ModelClient(Protocol):
    """Interface for fetching model replies."""

    def answer(self, df: DataFrame, model: str) -> DataFrame:
        """Return one row for each record that `model` answered, with its `reply`. An error must fail the job."""


def with_latest_replies(
    df: DataFrame, replies_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Inner join `df` to the `reply` of the latest successful call per id and `group_cols`.

    Both sides are filtered to their shared ids before either is shuffled.
    """
    calls_df = replies_df.filter("reply IS NOT NULL").withColumnRenamed("log_id", "id")
    shared_ids = IdSet(df, within=calls_df)
    latest_df = (
        shared_ids.narrow(calls_df)
        .groupBy("id", *group_cols)
        .agg(F.max_by("reply", "call_id").alias("reply"))
    )
    return shared_ids.narrow(df).join(latest_df, "id")


@dataclass(frozen=True)
class RecordedReplies:
    """Looks up replies by record id in a table of earlier calls (`call_id`, `log_id`, `model`, `reply`)."""

    replies: DataFrame

    def answer(self, df: DataFrame, model: str) -> DataFrame:
        return with_latest_replies(df, self.replies.filter(F.col("model") == model))


def post_json(url: str, body: dict, timeout: float) -> dict:
    """Send `body` as JSON and decode the response."""
    request = urllib.request.Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json"}
    )
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.load(response)


@dataclass(frozen=True)
class HttpModel:
    """Calls an Ollama-compatible endpoint from the executors, once per record.

    At most `tasks * calls_per_task` calls run concurrently, regardless of cluster size. Network errors, rate limits
    and server errors are retried with exponential backoff. Once `attempts` is exhausted the job fails, because
    storing a fallback row would permanently mark the record as parsed.
    """

    endpoint: str = field(
        default_factory=lambda: os.environ.get(ENDPOINT_ENV_VAR, DEFAULT_ENDPOINT)
    )
    tasks: int = 8
    calls_per_task: int = 4
    timeout: float = 120.0
    attempts: int = 4
    first_pause: float = 1.0
    post: Callable[[str, dict, float], dict] = post_json

    def answer(self, df: DataFrame, model: str) -> DataFrame:
        reply = F.coalesce("reply", F.raise_error(F.col("error")))
        return self.attempt(df, model).withColumn("reply", reply).drop("error")

    def attempt(self, df: DataFrame, model: str) -> DataFrame:
        """Add each record's `reply`, or an `error` on failure. A task stops making calls after its first error."""

        def fetch_replies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            result_type = pa.struct({"reply": pa.string(), "error": pa.string()})
            errors = []

            def call_model(text: str) -> dict[str, str]:
                if not errors:
                    try:
                        return {"reply": self.ask(text, model)}
                    except (OSError, ValueError, KeyError) as error:
                        errors.append(f"the call to {model} failed with {error!r}")
                return {"error": errors[0]}

            with ThreadPoolExecutor(self.calls_per_task) as pool:
                for texts in batches:
                    yield pa.array(
                        list(pool.map(call_model, texts.to_pylist())), result_type
                    )

        # Mark the UDF as non-deterministic so that the optimizer neither duplicates it nor moves it ahead of a filter.
        reply_udf = F.arrow_udf(
            fetch_replies, "reply string, error string"
        ).asNondeterministic()
        results_df = df.repartition(self.tasks).withColumn(
            "_outcome", reply_udf("raw_text")
        )
        return results_df.select("*", "_outcome.*").drop("_outcome")

    def ask(self, record: str, model: str) -> str:
        """Return the model's reply for one record, retrying transient errors."""
        body = {
            "model": model,
            "system": PARSE_PROMPT,
            "prompt": record,
            "stream": False,
            "options": {"temperature": TEMPERATURE, "num_predict": MAX_TOKENS},
        }
        url = f"{self.endpoint.rstrip('/')}/api/generate"
        for attempt in range(self.attempts - 1):
            try:
                return self.post(url, body, self.timeout)["response"]
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code not in (408, 429)
                ):
                    raise
                time.sleep(self.first_pause * 2**attempt)
        return self.post(url, body, self.timeout)["response"]


@dataclass(frozen=True)
class RememberedReplies:
    """Caches replies from a `live` model in the `warehouse` to avoid paying for the same record twice.

    If a call fails, the run fails too, but only after the other replies are stored. A restart requests only the
    missing replies.
    """

    live: HttpModel
    warehouse: Warehouse

    def answer(self, df: DataFrame, model: str) -> DataFrame:
        replies_table = self.warehouse.table(
            REPLIES_TABLE, StructType.fromDDL(REPLY_SCHEMA)
        ).create()
        cached_df = (
            replies_table.read()
            .filter((F.col("model") == model) & F.isnotnull("reply"))
            .selectExpr("log_id AS id")
        )
        results_df = self.live.attempt(
            IdDifference(df.select("id", "raw_text"), cached_df).missing(), model
        )
        run_id = (replies_table.mark("run") or 0) + 1
        calls_df = results_df.withColumns(
            {"call_id": F.lit(run_id), "log_id": F.col("id"), "model": F.lit(model)}
        )
        appended = replies_table.append(calls_df, {"run": run_id})
        if failed_call := appended.frame.filter("error IS NOT NULL").first():
            raise ConnectionError(failed_call.error)
        return RecordedReplies(replies_table.read()).answer(df, model)
