"""Survey API call outcomes: retries, failures and hourly health metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.bodies import is_valid_response
from townscope.functions.numbers import utc_hour
from townscope.operators.relational import first_per_key, join_on
from townscope.tables import REQUEST_COLUMNS


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit and exponential backoff. `jitter` adds a random fraction of each delay."""

    tries: int = 5
    first_wait: float = 0.5
    jitter: float = 0.1

    def wait_before(self, attempt: int) -> float:
        """Return the backoff in seconds before the given attempt, excluding jitter."""
        return self.first_wait * 2 ** (attempt - 2) if attempt > 1 else 0.0

    def total_wait(self, n_attempts: int) -> float:
        """Return the cumulative backoff in seconds after `n_attempts` attempts."""
        return sum(self.wait_before(attempt) for attempt in range(1, n_attempts + 1))


def replay_calls(log_df: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Replay each logged call until an attempt succeeds or retries are exhausted.

    An attempt missing from the log counts as a timeout. Returns one row per call with its request,
    `ok`, `attempts`, `backoff_seconds` and the last attempt's `response_id`, `status` and `body`.
    """
    attempt_numbers = range(1, policy.tries + 1)
    response = F.struct("good", "response_id", "status", "body")
    attempt_cols = [
        F.min_by(response, F.when(F.col("attempt") == n, F.col("response_id"))).alias(
            f"try_{n}"
        )
        for n in attempt_numbers
    ]
    request = F.min_by(F.struct(*REQUEST_COLUMNS), "response_id").alias("request")
    calls = (
        log_df.withColumn("good", is_valid_response())
        .groupBy("call_id")
        .agg(request, *attempt_cols)
    )

    n_attempts = F.coalesce(
        *(F.when(F.col(f"try_{n}.good"), n) for n in attempt_numbers),
        F.lit(policy.tries),
    )
    last_response = F.element_at(
        F.array(*(f"try_{n}" for n in attempt_numbers)), n_attempts
    )
    backoff = F.element_at(
        F.lit([policy.total_wait(n) for n in attempt_numbers]), F.col("attempts")
    )
    return calls.withColumns({"attempts": n_attempts, "last": last_response}).select(
        "call_id",
        "request.*",
        F.col("last.good").eqNullSafe(True).alias("ok"),
        "attempts",
        "last.response_id",
        "last.status",
        "last.body",
        backoff.alias("backoff_seconds"),
    )


def failed_calls(validated_df: DataFrame) -> DataFrame:
    """Return the request and last attempt of each attempted call that has no `good` response."""
    failed_attempts = validated_df.where("NOT good AND response_id IS NOT NULL").select(
        "call_id", "response_id", "attempt", "status", *REQUEST_COLUMNS
    )
    never_succeeded = join_on(
        failed_attempts, validated_df.where("good"), ["call_id"], "anti"
    )
    return first_per_key(
        never_succeeded, ["call_id"], [F.bitwise_not("attempt"), "response_id"]
    )


def hourly_health(
    attempts: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Count attempts, retries and failures per UTC hour and kind, given deduplicated attempts."""
    status = F.col("status")
    attempt = F.col("attempt")
    is_failed = ~status.eqNullSafe(200)
    return attempts.groupBy(
        utc_hour(F.col("fetched_at")).alias("hour_start"), "kind"
    ).agg(
        F.count("*").alias("n_attempts"),
        F.count_if(attempt > 1).alias("n_retries"),
        F.count_if(is_failed).alias("n_failed"),
        F.count_if(status == 429).alias("n_throttled"),
        F.count_if(status.isNull()).alias("n_timeouts"),
        F.count_if(is_failed & (attempt >= policy.tries)).alias("n_exhausted"),
    )
