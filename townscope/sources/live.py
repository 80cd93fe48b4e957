"""Calls to the real survey service, made from the executors within its daily quota."""

import os
import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from http.client import HTTPException
from threading import Lock
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from townscope.functions.bodies import REQUIRED_PARAMS, is_valid_response
from townscope.functions.numbers import utc_day
from townscope.functions.urls import Endpoints
from townscope.operators.calls import RetryPolicy
from townscope.operators.numbering import number_rows
from townscope.operators.relational import union_all
from townscope.operators.requests import REQUESTS_PER_DAY
from townscope.sources.folders import materialize
from townscope.sources.service import REQUEST_KEYS_BY_KIND
from townscope.sources.store import Store
from townscope.tables import RESPONSES, STRING

# Fetches one address and returns its status and body, both None if nothing came back.
Transport = Callable[[str], tuple[int | None, str | None]]

# The response log, with the address that each attempt went to.
CALL_LOG = replace(RESPONSES, columns={**RESPONSES.columns, "url": STRING})


def _utc_now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class HttpTransport:
    """Fetches over HTTP. The access key is read on the executor and never reaches a table."""

    key_variable: str = "SURVEY_API_KEY"
    timeout: float = 60.0

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        key = os.environ.get(self.key_variable)
        if key and not url.endswith(".html"):
            url += f"{'&' if '?' in url else '?'}key={quote(key)}"
        try:
            with urlopen(url, timeout=self.timeout) as response:
                status = response.status
                body = response.read().decode(errors="replace")
        except HTTPError as refusal:
            return refusal.code, None
        except (OSError, HTTPException):
            return None, None
        return status, body.replace(key, "") if key else body


@dataclass(frozen=True)
class LiveService:
    """Fetches what is asked for and logs every attempt in a store before anything reads it.

    An address that has a good response in the log is not called again. So a load that runs out of
    quota or tries goes on where it stopped when it is next started. A task that is lost repeats its
    own calls; the log counts them once.
    """

    store: Store
    transport: Transport = HttpTransport()
    endpoints: Endpoints = Endpoints()
    retry: RetryPolicy = RetryPolicy()
    concurrency: int = 40
    daily_quota: int = REQUESTS_PER_DAY
    clock: Callable[[], datetime] = _utc_now
    # Callers share the quota, the limit on concurrency and the numbering of the log.
    _one_at_a_time: Lock = field(default_factory=Lock, repr=False)

    def answer(self, kind: str, requests: DataFrame) -> DataFrame:
        """Return all logged attempts for some requests, after making the calls that are due.

        A request that the quota has not yet allowed gives one row with attempt 0 and no status.
        """
        addressed = requests.withColumns(
            {"kind": F.lit(kind), "url": self.endpoints.url(kind)}
        )
        columns = dict.fromkeys(
            ["kind", *REQUEST_KEYS_BY_KIND[kind], *REQUIRED_PARAMS[kind]]
        )
        calls = materialize(
            addressed.select(*columns, "url", F.xxhash64("url").alias("call_id"))
            .where("url IS NOT NULL")
            .distinct()
        )
        with self._one_at_a_time:
            for attempt in range(1, self.retry.tries + 1):
                if not self._try_open_calls(calls, attempt):
                    break
        attempts = self.store.read_or_empty(CALL_LOG).join(calls, "url", "semi")
        waiting = calls.join(attempts, "url", "anti").withColumn("attempt", F.lit(0))
        return union_all([attempts, waiting])

    def _try_open_calls(self, calls: DataFrame, attempt: int) -> bool:
        """Try each unanswered call once, as far as today's quota goes; tell whether any failed."""
        log = self.store.read_or_empty(CALL_LOG)
        today = utc_day(F.col("fetched_at")) == utc_day(F.lit(self.clock()))
        used, last_id = log.agg(F.count_if(today), F.max("response_id")).first()
        if used >= self.daily_quota:
            return False

        history = (
            log.join(calls, "url", "semi")
            .groupBy("url")
            .agg(
                F.bool_or(is_valid_response()).alias("answered"),
                F.count("*").alias("tries"),
            )
        )
        open_calls = calls.join(history, "url", "left").where("answered IS NOT TRUE")
        # Untried calls go first, so that a few that always fail cannot use up every day's quota.
        first_id = (last_id or 0) + 1
        queue = number_rows(open_calls, "response_id", ["tries", "url"], start=first_id)
        due = queue.where(F.col("response_id") < first_id + self.daily_quota - used)
        made = self.store.append(CALL_LOG, self._fetch(due, attempt))
        return not made.where(~is_valid_response()).isEmpty()

    def _fetch(self, calls: DataFrame, attempt: int) -> DataFrame:
        """Add each call's answer. Tasks times threads never exceeds the concurrency."""
        tasks = min(
            self.concurrency, calls.sparkSession.sparkContext.defaultParallelism
        )
        threads = self.concurrency // tasks
        transport = self.transport
        clock = self.clock
        wait = self.retry.wait_before(attempt)
        jitter = self.retry.jitter

        def call(url: str) -> tuple[int | None, str | None, datetime]:
            time.sleep(wait * (1 + jitter * random.random()))
            return (*transport(url), clock())

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    statuses, bodies, times = zip(
                        *pool.map(call, batch["url"].to_pylist())
                    )
                    yield (
                        batch.append_column("status", pa.array(statuses, pa.int32()))
                        .append_column("body", pa.array(bodies, pa.string()))
                        .append_column(
                            "fetched_at", pa.array(times, pa.timestamp("us", "UTC"))
                        )
                    )

        answer = [CALL_LOG.schema[name] for name in ("status", "body", "fetched_at")]
        fetched = calls.repartition(tasks).mapInArrow(
            fetch, StructType([*calls.schema, *answer])
        )
        return fetched.withColumn("attempt", F.lit(attempt))
