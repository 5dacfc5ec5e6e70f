"""Physical plans: equi-joins only, no Python evaluation, pushdown to the scan."""

import contextlib
import io

import pytest

from groundtime import jobs

CHECKED = [
    "match_interruptions", "match_either_key", "normalize_klm", "resolve_aircraft", "insert_records",
    "check_required_columns", "retry_rejected", "skip_processed_files", "export_review", "update_records",
    "review_diff", "links_to_delete", "sync_root_codes", "sync_part_removals", "store_interruption_coverage",
    "top_fail_codes", "supplier_downtime", "repeat_defects", "aircraft_oos_hours", "orphan_links",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_no_pair_joins_or_python(spark, small, name):
    plan = plan_of(getattr(jobs, name)(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = plan_of(jobs.scan_records(spark, small))
    assert "PushedFilters: [IsNotNull(reference_date)]" in plan
    read = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "event_description" not in read and "reference_date" in read
