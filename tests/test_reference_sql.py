"""Jobs whose result plain SQL can state, checked against that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.helpers import duck, same_rows
from vectorbay.operators.sql import reference_sql
from vectorbay.plans import jobs
from vectorbay.streaming import jobs as streams

CASES = [
    ("daily_requests", jobs.daily_requests, "daily_requests"),
    ("request_rate_report", jobs.request_rate_report, "request_rate_report"),
    ("memory_metadata_errors", jobs.memory_metadata_errors, "memory_metadata_errors"),
    ("thread_summary", jobs.thread_summary, "thread_summary"),
    ("stream_usage_counts", streams.stream_usage_counts, "monthly_usage"),
    ("validate_vectors", jobs.validate_vectors, "vector_problems"),
    ("collection_lifecycle", jobs.collection_lifecycle, "scope_registry_check"),
    ("late_request_audit", jobs.late_request_audit, "arrival_lag"),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    sf001 = os.path.join(data_root, folder)
    got = job(spark, sf001).toPandas()
    want = duck(sf001, reference_sql(sql))
    assert sorted(got.columns) == sorted(want.columns)
    same_rows(got, want, list(want.columns))
    assert len(got) > 0
