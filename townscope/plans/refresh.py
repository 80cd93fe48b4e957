"""Resumable scheduled job that runs the ingest, warehouse build, reports and tier study."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.operators.ledger import next_stage
from townscope.plans.ingest import DEFAULT_DATASETS, DEFAULT_YEARS, IngestPipeline
from townscope.plans.reports import run_reports
from townscope.plans.study import PLACE_TIERS, run_study
from townscope.plans.warehouse import rebuild_warehouse, write_wide_matrix
from townscope.sources.local import create_local_df
from townscope.sources.service import SurveyService
from townscope.sources.store import Store
from townscope.tables import BASE_TABLES, RELEASE_KEY, STRING, VARIABLES, Table

logger = logging.getLogger(__name__)

# Completed stages, each with the fingerprint of the base tables it was built from.
REFRESH_PROGRESS = Table("refresh_progress", {"stage": STRING, "built_from": STRING})


def _get_store_fingerprint(store: Store) -> str:
    """Return a string that identifies the latest version of every base table."""
    latest_versions = (
        version for table in BASE_TABLES for version in store.versions(table)[-1:]
    )
    return ",".join("/".join(version.split("/")[-2:]) for version in latest_versions)


def refresh_pipeline(
    spark: SparkSession,
    root_dir: str,
    service: SurveyService,
    datasets: Sequence[str] = DEFAULT_DATASETS,
    years: Sequence[int] = DEFAULT_YEARS,
    by_state: bool = False,
) -> DataFrame:
    """Refresh `store`, `warehouse`, `reports` and `study` under `root_dir`.

    The ingest skips work that its ledger marks as complete. A downstream stage is skipped if it has
    completed since rows were last added to the store. Returns each place's tier and whether the
    upstream ingest is `complete`. If it is not, the study's `open_releases` table lists the next
    stage of each unfinished release.
    """
    job_store = Store(spark, root_dir)
    store, warehouse, reports, study = (
        Store(spark, f"{root_dir}/{name}")
        for name in ("store", "warehouse", "reports", "study")
    )
    flags = IngestPipeline(store, service, by_state=by_state).run(datasets, years).flags
    pending_releases = flags.select(
        *RELEASE_KEY, next_stage().alias("next_stage")
    ).dropna()

    stages = {
        "warehouse": lambda: rebuild_warehouse(store, warehouse),
        "reports": lambda: run_reports(warehouse, reports),
        "study": lambda: run_study(
            write_wide_matrix(warehouse), store.read(VARIABLES), study
        ),
    }
    fingerprint = _get_store_fingerprint(store)
    progress = job_store.read_or_empty(REFRESH_PROGRESS)
    completed_stages = {
        row.stage
        for row in progress.where(progress.built_from == fingerprint).collect()
    }
    for name, run_stage in stages.items():
        if name in completed_stages:
            logger.info("%s is up to date", name)
            continue
        run_stage()
        job_store.append(
            REFRESH_PROGRESS,
            create_local_df(spark, [(name, fingerprint)], REFRESH_PROGRESS.schema),
        )
    is_complete = study.replace("open_releases", pending_releases).isEmpty()
    if not is_complete:
        logger.warning(
            "the tiers rest on an unfinished ingest; see open_releases in %s",
            study.root,
        )
    return study.read(PLACE_TIERS).withColumn("complete", F.lit(is_complete))
