"""Feed checks and matching queries against their expected-result SQL on whole tables."""

from __future__ import annotations

import pytest

from keelson.plans import feed_checks, feed_sql, matching, matching_sql
from tests.compare import assert_same_bag, duck

CASES = [
    (feed_checks.decode_person_messages, feed_sql.DECODE_PERSON_MESSAGES_SQL),
    (feed_checks.decode_token_messages, feed_sql.DECODE_TOKEN_MESSAGES_SQL),
    (feed_checks.feed_redelivered_messages, feed_sql.FEED_REDELIVERED_MESSAGES_SQL),
    (feed_checks.malformed_payload_quarantine, feed_sql.MALFORMED_PAYLOAD_QUARANTINE_SQL),
    (feed_checks.valid_person_messages, feed_sql.VALID_PERSON_MESSAGES_SQL),
    (feed_checks.valid_draw_messages, feed_sql.VALID_DRAW_MESSAGES_SQL),
    (feed_checks.offset_gap_report, feed_sql.OFFSET_GAP_REPORT_SQL),
    (feed_checks.late_arrival_profile, feed_sql.LATE_ARRIVAL_PROFILE_SQL),
    (feed_checks.feed_quality_hourly, feed_sql.FEED_QUALITY_HOURLY_SQL),
    (matching.lottery_match_backfill, matching_sql.LOTTERY_MATCH_BACKFILL_SQL),
    (matching.lottery_match_windows, matching_sql.LOTTERY_MATCH_WINDOWS_SQL),
    (matching.match_pairs_backfill, matching_sql.MATCH_PAIRS_BACKFILL_SQL),
    (matching.unmatched_person_messages, matching_sql.UNMATCHED_PERSON_MESSAGES_SQL),
    (matching.match_rate_by_token, matching_sql.MATCH_RATE_BY_TOKEN_SQL),
    (matching.hourly_match_totals, matching_sql.HOURLY_MATCH_TOTALS_SQL),
    (matching.contacts_match_summary, matching_sql.CONTACTS_MATCH_SUMMARY_SQL),
    (matching.match_offset_histogram, matching_sql.MATCH_OFFSET_HISTOGRAM_SQL),
    (matching.token_window_counts, matching_sql.TOKEN_WINDOW_COUNTS_SQL),
    (matching.person_window_counts, matching_sql.PERSON_WINDOW_COUNTS_SQL),
    (matching.hot_token_top_k, matching_sql.HOT_TOKEN_TOP_K_SQL),
    (matching.handle_variant_report, matching_sql.HANDLE_VARIANT_REPORT_SQL),
    (matching.contact_full_name, matching_sql.CONTACT_FULL_NAME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, query, sql, scale, sf001, odd):
    folder = sf001 if scale == "sf0.01" else odd
    n = assert_same_bag(query(spark, folder), duck(folder), sql)
    assert n > 0


@pytest.mark.parametrize("query,sql", [
    (feed_checks.person_feed_latest_first, feed_sql.PERSON_FEED_LATEST_FIRST_SQL),
    (feed_checks.token_feed_latest_first, feed_sql.TOKEN_FEED_LATEST_FIRST_SQL),
])
def test_latest_first_order(spark, sf001, query, sql):
    df = query(spark, sf001)
    assert_same_bag(df, duck(sf001), sql)
    ts_col = df.columns[-1]
    times = [r[0] for r in df.select(ts_col).collect()]
    assert all(a >= b for a, b in zip(times, times[1:]))
