"""Every query against the plain SQL that states its result."""

from functools import partial

import pytest

from echoless.plans import (
    dedup,
    dedup_reports,
    delivery,
    jobs,
    joins,
    profiles,
    records,
    streams,
)
from echoless.settings import ROWS_PER_BATCH_KEY
from echoless.sources.folders import Folder
from tests.support import to_multiset, column_types, run_sql, setting

QUERIES_WITH_SQL = [
    (jobs.dedup_job, jobs.DEDUP_JOB_OUTPUT_SQL),
    (jobs.join_job, jobs.JOINED_TOPIC_SQL),
    (jobs.reprocess, jobs.RECOVERED_RECORDS_SQL),
    (jobs.console_dedup_job, jobs.DELIVERED_LINES_SQL),
    (jobs.publish_dedup_job, jobs.DELIVERED_SENDS_SQL),
    (jobs.publish_join_job, jobs.JOINED_SENDS_SQL),
    (jobs.copy_through_topic, jobs.INPUT_RECORDS_SQL),
    (jobs.copy_to_two_topics, jobs.FORWARDED_RECORDS_SQL),
    (records.ingest_keyed_lines, records.PARSED_LINES_SQL),
    (records.inspect_records, records.RECORD_LINES_SQL),
    (records.extract_event_id, records.EVENT_ID_STATUS_SQL),
    (records.key_by_value, records.KEYED_BY_VALUE_SQL),
    (delivery.publish_atomic, delivery.COMMITTED_SENDS_SQL),
    (delivery.txn_outcomes, delivery.TRANSACTION_OUTCOMES_SQL),
    (delivery.producer_delivery_audit, delivery.DELIVERY_AUDIT_SQL),
    (delivery.aborted_shadowing, delivery.SHADOWED_SENDS_SQL),
    (delivery.consume_incremental, delivery.UNREAD_RECORDS_SQL),
    (delivery.consumer_lag, delivery.GROUP_LAG_SQL),
    (delivery.commit_rewinds, delivery.REWINDS_SQL),
    (delivery.rewind_to_time, delivery.SEEK_TO_TIMESTAMP_SQL),
    (dedup.dedup_window, dedup.FIRST_ARRIVALS_SQL),
    (dedup.flag_input_duplicates, dedup.DUPLICATE_FLAGS_SQL),
    (dedup.dedup_per_partition, dedup.PARTITION_DEDUP_SQL),
    (dedup.dedup_except_heartbeats, dedup.DEDUP_WITH_HEARTBEATS_SQL),
    (dedup.dedup_retention, dedup.RETENTION_STATUS_SQL),
    (dedup.dedup_by_json_id, dedup.JSON_ID_DEDUP_SQL),
    (dedup.dedup_by_key_and_value, dedup.SENDER_DEDUP_SQL),
    (dedup.dedup_any_table, dedup.BURST_STARTS_SQL),
    (dedup.seen_id_ledger, dedup.DEDUP_STATE_SQL),
    (dedup.dedup_resume_from_ledger, dedup.RESUMED_DEDUP_SQL),
    (dedup.dedup_daily_load, dedup.CLEAN_TABLE_SQL),
    (dedup.first_seen_upsert, dedup.ID_REGISTRY_SQL),
    (dedup_reports.duplicate_sources, dedup_reports.DUPLICATES_BY_SENDER_SQL),
    (dedup_reports.duplicate_bursts, dedup_reports.BURSTS_SQL),
    (dedup_reports.top_duplicated_ids, dedup_reports.MOST_DUPLICATED_IDS_SQL),
    (dedup_reports.dedup_scope_leaks, dedup_reports.CROSS_PARTITION_DUPLICATES_SQL),
    (dedup_reports.dedup_window_sweep, dedup_reports.DROPS_BY_WINDOW_SQL),
    (dedup_reports.retention_sweep, dedup_reports.MISSES_BY_RETENTION_SQL),
    (dedup_reports.payload_conflicts, dedup_reports.CONFLICTING_PAYLOADS_SQL),
    (dedup_reports.state_size_peaks, dedup_reports.STATE_PEAKS_SQL),
    (dedup_reports.duplicate_lineage, dedup_reports.LINEAGE_SQL),
    (dedup_reports.linked_id_groups, dedup_reports.CONNECTED_COMPONENTS_SQL),
    (joins.join_logs, joins.PAIRS_SQL),
    (joins.joined_values, joins.JOINED_VALUES_SQL),
    (joins.join_unmatched, joins.UNMATCHED_SQL),
    (joins.join_nearest, joins.NEAREST_PAIRS_SQL),
    (joins.dedup_then_join, joins.DEDUP_THEN_JOIN_SQL),
    (joins.join_then_dedup, joins.JOIN_THEN_DEDUP_SQL),
    (joins.rekey_then_join, joins.PAIRS_BY_ACCOUNT_SQL),
    (joins.join_fanout_by_key, joins.FANOUT_BY_KEY_SQL),
    (joins.join_window_sweep, joins.PAIRS_BY_WINDOW_SQL),
    (joins.join_match_rate, joins.HOURLY_MATCH_RATE_SQL),
    (joins.copartition_check, joins.CROSS_PARTITION_KEYS_SQL),
    (streams.dedup_stream, streams.STREAM_DEDUP_SQL),
    (streams.stream_dedup_shared_clock, streams.GLOBAL_STREAM_TIME_DEDUP_SQL),
    (streams.count_by_key, streams.COUNTS_BY_VALUE_SQL),
    (streams.stream_dedup_count, streams.ACCOUNT_EVENTS_SQL),
    (streams.stream_duplicate_rate, streams.HOURLY_DUPLICATE_RATE_SQL),
    (streams.stream_latest_by_key, streams.LATEST_BY_KEY_SQL),
    (streams.stream_ingest_records, streams.VALIDATED_RECORDS_SQL),
    (streams.stream_dedup_join, streams.STREAM_DEDUP_THEN_JOIN_SQL),
    (streams.stream_outer_join, streams.LEFT_OUTER_JOIN_SQL),
    (streams.stream_retry_storms, streams.STORM_ALERTS_SQL),
    (profiles.partition_profile, profiles.PARTITION_PROFILE_SQL),
    (profiles.lateness_profile, profiles.LATENESS_PROFILE_SQL),
    (profiles.approx_heavy_ids, profiles.HEAVY_HITTERS_SQL),
    (profiles.learn_duplicate_risk, profiles.SENDER_RISK_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    "query, sql",
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)


def assert_matches_sql(spark, folder, query, sql):
    result = query(spark, folder).toArrow()
    expected = run_sql(folder, sql)
    assert expected.num_rows > 0
    assert column_types(result) == column_types(expected)
    assert to_multiset(result) == to_multiset(expected)


@parametrize_queries
def test_on_sample_tables(spark, sample_folder, query, sql):
    assert_matches_sql(spark, sample_folder, query, sql)


@pytest.mark.slow
@parametrize_queries
def test_on_awkward_tables_in_split_groups_and_several_batches(
    spark, awkward_folder, tiny_groups, query, sql
):
    with setting(spark, ROWS_PER_BATCH_KEY, 190):
        assert_matches_sql(spark, awkward_folder, query, sql)


@pytest.mark.slow
@pytest.mark.parametrize(
    "query",
    [jobs.dedup_job, jobs.publish_dedup_job, streams.stream_outer_join],
    ids=lambda query: query.__name__,
)
def test_when_stopped_after_every_single_commit(
    spark, awkward_folder, tmp_path, monkeypatch, query
):
    commit, stops = Folder.rename_to, []

    def commit_and_stop(draft, target):
        commit(draft, target)
        stops.append(target)
        raise OSError("machine lost")

    monkeypatch.setattr(Folder, "rename_to", commit_and_stop)
    resumable = partial(query, work_path=tmp_path)
    with setting(spark, ROWS_PER_BATCH_KEY, 300):
        for _ in range(20):
            try:
                assert_matches_sql(
                    spark, awkward_folder, resumable, dict(QUERIES_WITH_SQL)[query]
                )
                break
            except Exception as error:
                if "machine lost" not in str(error):
                    raise
    assert 6 < len(set(stops)) == len(stops) < 20
