"""Test full and incremental warehouse builds."""

import re

import pytest
from tests.compare import collect_rows
from townscope.operators.star import DENORMALIZED
from townscope.plans.reports import run_reports, summarize_reports
from townscope.queries import reports as report_queries
from townscope.sources.matrix_csv import read_matrix_csv
from townscope.tables import ESTIMATES


def fact_ids(facts) -> list[int]:
    return sorted(fact_id for (fact_id,) in collect_rows(facts.select("fact_id")))


def test_report_query_reads_only_materialized_denormalized_table(
    spark, tiny_dir, monkeypatch
):
    def raise_with_input_dirs(facts, *_):
        raise InterruptedError({path.rpartition("/")[0] for path in facts.inputFiles()})

    monkeypatch.setattr("townscope.plans.reports.write_reports", raise_with_input_dirs)
    with pytest.raises(InterruptedError) as exc_info:
        report_queries.run_reports(spark, tiny_dir)
    [input_dir] = exc_info.value.args[0]
    assert f"/{DENORMALIZED.name}/version=" in input_dir
