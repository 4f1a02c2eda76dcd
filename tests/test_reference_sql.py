"""Each query with reference SQL returns exactly what the SQL returns (as a multiset)."""

import os

import pytest

from authlens.plans import detection, features, jobs, locations
from oracle import compare, duck

CASES = [
    (detection.failed_logins, detection.FAILED_LOGINS_SQL),
    (detection.failures_in_time_order, detection.FAILURES_IN_TIME_ORDER_SQL),
    (detection.ip_bursts, detection.IP_BURSTS_SQL),
    (detection.username_bursts, detection.USERNAME_BURSTS_SQL),
    (detection.bruteforce_alerts, detection.BRUTEFORCE_ALERTS_SQL),
    (detection.alerts_page, detection.ALERTS_PAGE_SQL),
    (detection.dashboard_kpis, detection.DASHBOARD_KPIS_SQL),
    (features.trailing_lookback, features.TRAILING_LOOKBACK_SQL),
    (features.ip_failure_features, features.IP_FAILURE_FEATURES_SQL),
    (features.failures_by_ip, features.FAILURES_BY_IP_SQL),
    (features.top_failing_ips, features.TOP_FAILING_IPS_SQL),
    (features.failures_per_minute, features.FAILURES_PER_MINUTE_SQL),
    (features.report_kpis, features.REPORT_KPIS_SQL),
    (features.deduplicate_events, features.DEDUPLICATE_EVENTS_SQL),
    (features.classify_event_type, features.CLASSIFY_EVENT_TYPE_SQL),
    (features.derive_status, features.DERIVE_STATUS_SQL),
    (locations.geo_enrich, locations.GEO_ENRICH_SQL),
    (locations.attacker_positions, locations.ATTACKER_POSITIONS_SQL),
    (locations.attacker_first_events, locations.ATTACKER_FIRST_EVENTS_SQL),
    (locations.failures_by_location, locations.FAILURES_BY_LOCATION_SQL),
    (jobs.late_event_audit, jobs.LATE_EVENT_AUDIT_SQL),
    (jobs.partitioned_event_store, jobs.PARTITIONED_EVENT_STORE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    ok, msg = compare(query(spark, data_dir), duck(data_dir), sql)
    assert ok, msg
