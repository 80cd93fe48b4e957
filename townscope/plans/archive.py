"""Archive the service's raw responses alongside the tables decoded from them."""

from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.urls import Endpoints
from townscope.plans.writes import insert_if_absent
from townscope.sources.live import CALL_LOG
from townscope.sources.service import SurveyService
from townscope.sources.store import Store

ORIGINAL_RESPONSES = replace(CALL_LOG, name="original_responses", has_copies=False)


@dataclass(frozen=True)
class ArchivingService:
    """Wraps `service` and archives each response once, with its URL, before returning it."""

    service: SurveyService
    store: Store
    endpoints: Endpoints = Endpoints()
    _one_writer: Lock = field(default_factory=Lock, repr=False)

    def answer(self, kind: str, requests_df: DataFrame) -> DataFrame:
        """Archive the responses to the given requests and return all call attempts."""
        responses_df = self.service.answer(kind, requests_df)
        received_df = responses_df.where("response_id IS NOT NULL").distinct()
        archive_df = received_df.withColumn("url", self.endpoints.url(kind))
        with self._one_writer:
            insert_if_absent(
                self.store, ORIGINAL_RESPONSES, archive_df, F.col("kind") == kind
            )
        return responses_df
