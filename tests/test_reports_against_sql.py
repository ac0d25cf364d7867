"""Every table-level report equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from logdock.plans import archive_reports as AR
from logdock.plans import fleet_reports as FR
from logdock.plans import lake_reports as LR
from logdock.plans import requests as RQ
from logdock.streaming import arrivals as AV
from tests.conftest import duck, normalized

CASES = {
    "archive_health": (AR.archive_health_report, AR.ARCHIVE_HEALTH_BY_DAY_SQL),
    "name_collisions": (AR.log_name_collisions, AR.LOG_NAME_COLLISIONS_SQL),
    "date_mismatch": (AR.member_date_mismatch, AR.MEMBER_DATE_MISMATCH_SQL),
    "member_repeats": (AR.duplicate_member_names, AR.DUPLICATE_MEMBER_NAMES_SQL),
    "member_kinds": (AR.member_kind_stats, AR.MEMBER_KIND_STATS_SQL),
    "shared_contents": (AR.content_duplicate_logs, AR.CONTENT_DUPLICATE_LOGS_SQL),
    "latest_per_device": (AR.device_latest_log, AR.DEVICE_LATEST_LOG_SQL),
    "completeness": (AR.harvest_completeness, AR.HARVEST_COMPLETENESS_SQL),
    "repair_candidates": (AR.target_repair_candidates, AR.TARGET_REPAIR_CANDIDATES_SQL),
    "top_devices": (FR.top_devices_by_bytes, FR.TOP_DEVICES_BY_BYTES_SQL),
    "name_problems": (FR.nonconforming_names, FR.NONCONFORMING_NAMES_SQL),
    "clean_listing": (FR.listing_dedup, FR.LISTING_DEDUP_SQL),
    "late": (FR.late_uploads, FR.LATE_UPLOADS_SQL),
    "missing": (FR.missing_devices, FR.MISSING_DEVICES_SQL),
    "coverage": (FR.fleet_day_coverage, FR.FLEET_DAY_COVERAGE_SQL),
    "device_days": (FR.device_day_archives, FR.DEVICE_DAY_ARCHIVES_SQL),
    "search": (RQ.find_archives, RQ.FIND_ARCHIVES_SQL),
    "validate": (RQ.request_validate, RQ.REQUEST_VALIDATE_SQL),
    "match_counts": (RQ.request_match_counts, RQ.REQUEST_MATCH_COUNTS_SQL),
    "repeated_requests": (RQ.duplicate_requests, RQ.DUPLICATE_REQUESTS_SQL),
    "operators": (RQ.request_outcomes_by_operator, RQ.REQUEST_OUTCOMES_BY_OPERATOR_SQL),
    "snapshot_files": (LR.lake_snapshot_files, LR.LAKE_SNAPSHOT_FILES_SQL),
    "checkpoint_snapshot": (LR.lake_checkpoint_snapshot, LR.LAKE_CHECKPOINT_SNAPSHOT_SQL),
    "history": (LR.lake_table_history, LR.LAKE_TABLE_HISTORY_SQL),
    "orphans": (LR.lake_orphan_files, LR.LAKE_ORPHAN_FILES_SQL),
    "table_size": (LR.lake_table_size, LR.LAKE_TABLE_SIZE_SQL),
    "schema": (LR.lake_table_schema, LR.LAKE_TABLE_SCHEMA_SQL),
    "partitions": (LR.lake_partition_summary, LR.LAKE_PARTITION_SUMMARY_SQL),
    "table_status": (LR.lake_table_status, LR.LAKE_TABLE_STATUS_SQL),
    "inventory": (LR.lake_inventory_summary, LR.LAKE_INVENTORY_SUMMARY_SQL),
    "stream_states": (LR.checkpoint_stream_state, LR.CHECKPOINT_STREAM_STATE_SQL),
    "preview": (LR.table_preview, LR.TABLE_PREVIEW_SQL),
    "arrow_handoff": (LR.columnar_batch_handoff, LR.COLUMNAR_BATCH_HANDOFF_SQL),
    "hourly_arrivals": (AV.archive_arrivals_hourly, AV.ARCHIVE_ARRIVALS_HOURLY_SQL),
    "upload_gaps": (FR.device_upload_gaps, FR.DEVICE_UPLOAD_GAPS_SQL),
    "drift": (AR.target_drift, AR.TARGET_DRIFT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_report_matches_sql(spark, data_dir, scale, case):
    folder = os.path.join(data_dir, scale)
    fn, sql = CASES[case]
    got = normalized(tuple(r) for r in fn(spark, folder).collect())
    want = normalized(duck(folder).execute(sql).fetchall())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_size_quantiles_within_rank_tolerance(spark, data_dir, scale):
    import math

    from logdock.plans.archive_sql import FLEET_OUTCOMES_CTE

    folder = os.path.join(data_dir, scale)
    sizes: dict[str, list[int]] = {}
    sql = "WITH " + FLEET_OUTCOMES_CTE + " SELECT archive_day, file_size FROM outcomes WHERE member_name IS NOT NULL"
    for day, size in duck(folder).execute(sql).fetchall():
        sizes.setdefault(day, []).append(size)
    got = {r["archive_day"]: r for r in AR.winner_size_quantiles(spark, folder).collect()}
    assert set(got) == set(sizes)
    for day, values in sizes.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ok = [values[i - 1] for i in range(1, n + 1) if abs(i - target) <= 0.01 * n]
            assert row[col] in ok


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_device_estimate_within_five_percent(spark, data_dir, scale):
    from logdock.plans.archive_sql import FLEET_ARCHIVES_CTE

    folder = os.path.join(data_dir, scale)
    exact = dict(duck(folder).execute(
        "WITH " + FLEET_ARCHIVES_CTE + " SELECT archive_day, count(DISTINCT sn) FROM fleet GROUP BY 1").fetchall())
    got = {r["archive_day"]: r["devices"] for r in FR.distinct_devices_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
