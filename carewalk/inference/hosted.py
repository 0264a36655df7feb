"""Client for models hosted on the Anthropic Messages API. The SDK is an optional dependency."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from carewalk.inference.model import Completion, Limits, Model, Request, Throttled

# HTTP statuses for rate limiting and overload, and the backoff to use when Retry-After is missing or not an integer.
_RETRYABLE_STATUSES = (429, 503, 529)
_DEFAULT_BACKOFF_SECONDS = 5


def hosted_model(
    name: str,
    limits: Limits,
    send_temperature: bool = True,
    open_sdk: Callable[[], Any] | None = None,
) -> Model:
    """Create a `Model` that calls the named hosted model within the account's `limits`.

    Pass `send_temperature=False` for models that reject the temperature parameter. `open_sdk` is a factory
    that runs on the executors and can supply a custom SDK client, such as a cloud provider's.
    """
    open_sdk = open_sdk or _open_default_sdk
    return Model(lambda: HostedClient(open_sdk(), name, send_temperature), limits)


def get_configured_model(spark: SparkSession) -> Model | None:
    """Return the model set in `spark.carewalk.model`, if any, rate-limited to `spark.carewalk.requestsPerMinute`."""
    name = spark.conf.get("spark.carewalk.model", None)
    rate = float(spark.conf.get("spark.carewalk.requestsPerMinute", "50"))
    return hosted_model(name, Limits(requests_per_minute=rate)) if name else None


@dataclass(frozen=True)
class HostedClient:
    """Sends a request with its system prompt marked as cacheable, and returns the first text block as the reply."""

    sdk: Any
    name: str
    send_temperature: bool = True

    def __call__(self, request: Request) -> Completion:
        try:
            message = self.sdk.messages.create(
                model=self.name,
                max_tokens=request.max_tokens,
                system=[
                    {
                        "type": "text",
                        "text": request.system,
                        "cache_control": {"type": "ephemeral"},
                    }
                ],
                messages=[{"role": "user", "content": request.prompt}],
                extra_body=(
                    {"temperature": request.temperature}
                    if self.send_temperature
                    else None
                ),
            )
        except Exception as error:
            if getattr(error, "status_code", None) not in _RETRYABLE_STATUSES:
                raise
            retry_after = error.response.headers.get("retry-after", "")
            raise Throttled(
                int(retry_after)
                if retry_after.isdecimal()
                else _DEFAULT_BACKOFF_SECONDS
            ) from error
        texts = [block.text for block in message.content if block.type == "text"]
        usage = message.usage
        return Completion(
            reply=texts[0] if texts and message.stop_reason != "refusal" else None,
            input_tokens=usage.input_tokens + (usage.cache_creation_input_tokens or 0),
            cached_tokens=usage.cache_read_input_tokens,
            output_tokens=usage.output_tokens,
        )


def _open_default_sdk() -> Any:
    """Create a client with credentials from the executor's environment. SDK retries would bypass the rate limits."""
    try:
        import anthropic
    except ImportError as error:
        raise RuntimeError(
            "A hosted model needs the 'anthropic' package on every executor."
        ) from error
    return anthropic.Anthropic(max_retries=0)
