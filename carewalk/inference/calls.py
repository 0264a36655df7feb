"""Per-row model inference with rate limiting, retries and checkpointing."""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from carewalk.functions.batches import small_parts
from carewalk.functions.numbers import sum_or_zero
from carewalk.inference.model import Client, Limits, Model, Request, Throttled
from carewalk.inference.triage import accept_repeated_keys, parse_replies
from carewalk.operators.parallelism import task_count
from carewalk.sources.table import Table

TOKEN_COUNTS = ["input_tokens", "cached_tokens", "output_tokens"]
OUTCOME_COLUMNS = ["attempts", "reply_id", "reply", "error", *TOKEN_COUNTS]
UNANSWERED = "unanswered"

_CHARACTERS_PER_TOKEN = 3
# Minimum calls per thread in a chunk, to amortize the wait for the slowest thread at the end of each chunk.
_CALLS_PER_THREAD = 16
_CALL_SCHEMA = pa.schema(
    {
        "reply_id": pa.int64(),
        "reply": pa.string(),
        "failure": pa.string(),
        **dict.fromkeys(TOKEN_COUNTS, pa.int64()),
    }
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PromptSpec:
    """Maps rows to requests: the unique `key` column, the shared `system` prompt and the per-row `prompt`."""

    key: str
    system: str
    prompt: Column


def run_inference(
    rows: DataFrame,
    prompt_spec: PromptSpec,
    model: Model | None,
    checkpoint_dir: str,
    max_attempts: int = 1,
) -> DataFrame:
    """Call the model for each row until its reply contains a JSON object, up to `max_attempts` times.

    Returns the rows with their `attempts` count, the last attempt's `reply_id`, `reply` and `error`, and total
    token usage. Input rows are persisted to `checkpoint_dir/requests` and every call to `checkpoint_dir/replies`,
    so reading the result triggers no calls, and rerunning with the same directory resumes the earlier run.
    If `model` is None, the rows are only persisted, and are returned with 0 attempts and the error 'unanswered'.
    """
    if max_attempts < 1:
        raise ValueError(f"max_attempts must be at least 1, not {max_attempts}")
    accept_repeated_keys(rows.sparkSession)
    key = prompt_spec.key
    requests = _store_requests(
        rows, key, model and model.wave_size, f"{checkpoint_dir}/requests"
    )
    if model is None:
        defaults = [
            "0 AS attempts",
            "bigint(NULL) AS reply_id",
            "string(NULL) AS reply",
            f"'{UNANSWERED}' AS error",
        ]
        return (
            requests.read()
            .drop("wave")
            .selectExpr("*", *defaults, *[f"0L AS {name}" for name in TOKEN_COUNTS])
        )

    call_log = Table(rows.sparkSession, f"{checkpoint_dir}/replies")
    for wave in requests.partitions or ["empty"]:
        pending = prompts = requests.read([wave]).select(
            key, prompt_spec.prompt.alias("prompt")
        )
        for attempt in range(1, max_attempts + 1):
            partition = f"wave-{wave}-attempt-{attempt}"
            if partition not in call_log.partitions:
                _log.info("Calling the model for %s in %s", partition, checkpoint_dir)
                replies = call_model(
                    pending.withColumn("attempt", F.lit(attempt)),
                    prompt_spec.system,
                    model,
                )
                call_log.put(
                    partition, parse_replies(replies).drop("json_text", "record")
                )
            if attempt < max_attempts:
                failed = call_log.read([partition]).where(F.col("error").isNotNull())
                if failed.isEmpty():
                    break
                pending = prompts.join(failed, key, "left_semi")

    outcomes = (
        call_log.read()
        .groupBy(key)
        .agg(
            F.max("attempt").alias("attempts"),
            *[
                F.max_by(name, "attempt").alias(name)
                for name in ("reply_id", "reply", "error")
            ],
            *[sum_or_zero(name).alias(name) for name in TOKEN_COUNTS],
        )
    )
    return requests.read().drop("wave").join(outcomes, key)


def with_records(results: DataFrame) -> DataFrame:
    """Add each reply's parsed `record` to the output of `run_inference`."""
    return parse_replies(results).withColumn(
        "error", F.when(F.col("attempts") > 0, F.col("error")).otherwise(UNANSWERED)
    )


def call_model(requests: DataFrame, system: str, model: Model) -> DataFrame:
    """Replace each row's `prompt` with the model's completion, or with a `failure` message if the client raised.

    The result is lazy, so every action on it repeats the calls and their cost. Prefer `run_inference`.
    """
    passthrough_schema = StructType(
        [field for field in requests.schema if field.name != "prompt"]
    )
    if model.context is None:
        requests = requests.withColumn("context", F.lit(None).cast("string"))
    else:
        requests = requests.join(
            model.context,
            [name for name in model.context.columns if name != "context"],
            "left",
        )

    spark = requests.sparkSession
    # Dynamic allocation only adds executors when there is a backlog of pending tasks.
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    parallelism = (
        task_count(spark)
        if dynamic_allocation
        else spark.sparkContext.defaultParallelism
    )
    tasks = min(parallelism, model.limits.concurrent_calls or parallelism)
    if model.wave_size or model.limits != Limits():
        # The limits are split evenly across tasks, so the task count must be fixed.
        requests = requests.repartition(tasks, *passthrough_schema.names)
    map_fn = partial(
        _call_partition,
        system=system,
        connect=model.connect,
        limits=model.limits,
        tasks=tasks,
    )
    return requests.mapInArrow(
        map_fn,
        StructType(passthrough_schema.fields + from_arrow_schema(_CALL_SCHEMA).fields),
    )


class RateLimiter:
    """Throttles one task's calls so that `tasks` concurrent tasks together stay within the job-wide limits."""

    def __init__(self, limits: Limits, tasks: int):
        self._seconds_per_request = (
            60 * tasks / (limits.requests_per_minute or float("inf"))
        )
        self._seconds_per_token = (
            60 * tasks / (limits.input_tokens_per_minute or float("inf"))
        )
        self._free_at = time.monotonic()
        self._lock = threading.Lock()

    def wait(self, request: Request) -> None:
        """Block until the request may be sent. The token count is estimated from its length."""
        tokens = (len(request.system) + len(request.prompt)) / _CHARACTERS_PER_TOKEN
        with self._lock:
            now = time.monotonic()
            send_at = max(now, self._free_at)
            self._free_at = send_at + max(
                self._seconds_per_request, tokens * self._seconds_per_token
            )
        if send_at > now:
            time.sleep(send_at - now)

    def back_off(self, seconds: float) -> None:
        """Delay subsequent requests for the backoff period requested by the service."""
        with self._lock:
            self._free_at = max(self._free_at, time.monotonic() + seconds)


def _store_requests(
    rows: DataFrame, key: str, wave_size: int | None, path: str
) -> Table:
    """Persist the rows partitioned by `wave` (checkpoint batch), unless an earlier run already did."""
    requests = Table(rows.sparkSession, path, partition_by=F.col("wave"), cluster=False)
    if not requests.exists:
        num_waves = math.ceil(rows.count() / wave_size) if wave_size else 1
        if num_waves > 1:
            requests.replace(
                rows.withColumn("wave", F.pmod(F.xxhash64(key), F.lit(num_waves))).hint(
                    "rebalance", "wave"
                )
            )
        else:
            requests.replace(rows.withColumn("wave", F.lit(0)))
    return requests


def _call_partition(
    batches: Iterator[pa.RecordBatch],
    system: str,
    connect: Callable[[], Client],
    limits: Limits,
    tasks: int,
) -> Iterator[pa.RecordBatch]:
    client = connect()
    rate_limiter = RateLimiter(limits, tasks)

    def send_request(prompt: str, context: object) -> dict:
        request = Request(system, prompt, context)
        rate_limiter.wait(request)
        try:
            completion = client(request)
            # Replace lone surrogates (e.g. at the end of a truncated reply), which cannot be stored as UTF-8.
            reply = (
                completion.reply and completion.reply.encode(errors="replace").decode()
            )
        except Exception as error:
            if isinstance(error, Throttled):
                rate_limiter.back_off(error.seconds)
            return {"failure": f"{type(error).__name__}: {error}"}
        return completion._replace(reply=reply)._asdict()

    num_threads = (limits.concurrent_calls or tasks) // tasks
    chunks = (
        chunk
        for batch in batches
        for chunk in small_parts(batch, fewest_rows=num_threads * _CALLS_PER_THREAD)
    )
    with ThreadPoolExecutor(num_threads) as pool:
        for chunk in chunks:
            results = list(
                pool.map(
                    send_request,
                    chunk["prompt"].to_pylist(),
                    chunk["context"].to_pylist(),
                )
            )
            passthrough, replies = chunk.drop_columns(
                ["prompt", "context"]
            ), pa.RecordBatch.from_pylist(results, _CALL_SCHEMA)
            yield pa.record_batch(
                passthrough.columns + replies.columns,
                names=passthrough.column_names + replies.column_names,
            )
