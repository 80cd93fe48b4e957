"""End-to-end load of every available release and group, from the service to the place matrix."""

from collections.abc import Sequence

from townscope.functions.urls import Endpoints
from townscope.operators.sparse import SparseMatrix
from townscope.plans.archive import ArchivingService
from townscope.plans.ingest import IngestPipeline
from townscope.plans.warehouse import read_matrix, rebuild_warehouse
from townscope.sources.service import SurveyService
from townscope.sources.store import Store
from townscope.tables import BASE_TABLES

BOTH_SURVEYS = ("acs1", "acs5")


def full_load(
    service: SurveyService,
    store: Store,
    warehouse: Store,
    datasets: Sequence[str] = BOTH_SURVEYS,
    endpoints: Endpoints = Endpoints(),
) -> SparseMatrix:
    """Ingest the datasets' years, groups and margins, rebuild the warehouse and return the matrix.

    A rerun, including after an interruption, ingests only the data missing from the store and then
    overwrites the whole warehouse.
    """
    archiving_service = ArchivingService(service, store, endpoints)
    IngestPipeline(
        store, archiving_service, wanted_variables=(), margins=True
    ).discover(datasets)
    # If no release is available, no stage runs, so create any missing tables as empty.
    for table in BASE_TABLES:
        if not store.has(table):
            store.append(table, store.read_or_empty(table))
    rebuild_warehouse(store, warehouse)
    return read_matrix(warehouse)
