"""Request, response and configuration types for language model inference."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame


class Request(NamedTuple):
    """A single model request. `system` is shared by all requests in a job, so the service can cache it."""

    system: str
    prompt: str
    context: Any = None
    temperature: float = 0.0
    max_tokens: int = 4096


class Completion(NamedTuple):
    """A model response, with token usage if available. A null `reply` indicates a failed call."""

    reply: str | None
    reply_id: int | None = None
    input_tokens: int | None = None
    cached_tokens: int | None = None
    output_tokens: int | None = None


class Throttled(Exception):
    """Raised by a client to fail a call and make its task back off for `seconds`."""

    def __init__(self, seconds: float):
        super().__init__(f"the service asks to wait {seconds:g} seconds")
        self.seconds = seconds


Client = Callable[[Request], Completion]


@dataclass(frozen=True)
class Limits:
    """Job-wide concurrency and rate limits, shared across all tasks. None means unlimited."""

    concurrent_calls: int | None = None
    requests_per_minute: float | None = None
    input_tokens_per_minute: float | None = None

    def __post_init__(self) -> None:
        for name, limit in vars(self).items():
            if limit is not None and limit <= 0:
                raise ValueError(f"{name} must be positive, not {limit}")


@dataclass(frozen=True)
class Model:
    """Configuration for calling a language model from Spark tasks.

    `connect` runs once per task, so connections and credentials never leave the executors. The
    client it returns may be called from multiple threads, and may raise to fail a call.

    Replies are checkpointed roughly every `wave_size` calls, which bounds the work lost on interruption.
    Models that are free to call do not need these intermediate checkpoints.

    `context` is an optional lookup table with a `context` column, passed to the client as `Request.context`. Its
    other columns (the job's key, and `attempt` if present) form the join key to the requests, which must be unique.
    """

    connect: Callable[[], Client]
    limits: Limits = Limits()
    wave_size: int | None = 100_000
    context: DataFrame | None = None
