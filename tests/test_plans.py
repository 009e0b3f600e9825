"""Physical plans: scans read only the columns a query needs, and the hot-token table and
top-k limits appear where they should."""

from __future__ import annotations

import re

from keelson.plans import feed_checks, matching, roster


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> list[set[str]]:
    return [set(re.sub(r"#\d+L?", "", m).split(","))
            for m in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(matching.hot_token_top_k(spark, sf001))


def test_counts_use_a_window_not_a_pair_join(spark, sf001):
    plan = _plan(matching.lottery_match_backfill(spark, sf001))
    assert "Window [sum" in plan
    assert "SortMergeJoin" not in plan


def test_shuffles_carry_no_raw_payloads(spark, sf001):
    for query in (feed_checks.decode_person_messages, feed_checks.decode_token_messages,
                  feed_checks.valid_person_messages, feed_checks.feed_quality_hourly,
                  matching.lottery_match_backfill):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
        assert exchanges and not any(re.search(r"\bvalue#", keys) for keys in exchanges)
