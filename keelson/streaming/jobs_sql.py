"""Expected-result SQL (DuckDB dialect) for the bounded runs of the streaming jobs.

A streaming job run to the end of its input must give what the batch formulation gives.
"""

from keelson.plans.feed_sql import DECODE_PERSON_MESSAGES_SQL, DECODED_CTES
from keelson.plans.matching_sql import LOTTERY_MATCH_BACKFILL_SQL, MATCH_PAIRS_BACKFILL_SQL
from keelson.plans.roster_sql import ROSTER_MERGE_CHANGES_SQL

LOTTERY_MATCH_COUNTS_SQL = LOTTERY_MATCH_BACKFILL_SQL
MATCH_PAIRS_STREAM_SQL = MATCH_PAIRS_BACKFILL_SQL
PERSON_FEED_CLEAN_LANDING_SQL = DECODE_PERSON_MESSAGES_SQL
ROSTER_CHANGES_STREAM_UPSERT_SQL = ROSTER_MERGE_CHANGES_SQL

PERSON_FEED_ARCHIVE_SQL = "WITH " + DECODED_CTES + """
SELECT name, token, event_ts_m FROM people
"""

TOKEN_FEED_ARCHIVE_SQL = "WITH " + DECODED_CTES + """
SELECT token2, event_ts FROM draws
"""

# The table pipeline: 1-minute band, 1-minute windows.
LOTTERY_MATCH_COUNTS_TABLES_SQL = "WITH " + DECODED_CTES + """,
matched AS (
  SELECT p.topic, p.partition, p."offset", p.name, p.token, p.event_ts_m,
         COUNT(d.token2) AS matches
  FROM people p LEFT JOIN draws d
    ON p.token = d.token2
   AND d.event_ts BETWEEN p.event_ts_m - INTERVAL 1 MINUTE AND p.event_ts_m + INTERVAL 1 MINUTE
  GROUP BY ALL
)
SELECT name, token, CAST(sum(greatest(matches, 1)) AS BIGINT) AS "count"
FROM matched
GROUP BY floor(epoch_us(event_ts_m) / 60000000), name, token
"""

PERSON_LATEST_TOKEN_SQL = "WITH " + DECODED_CTES + """
SELECT name, token, event_ts_m FROM (
  SELECT name, token, event_ts_m,
         row_number() OVER (PARTITION BY name ORDER BY event_ts_m DESC, partition DESC, "offset" DESC) AS rn
  FROM people WHERE name IS NOT NULL AND token IS NOT NULL)
WHERE rn = 1
"""
# The rows of all stores of the fan-out job.
LOTTERY_FEED_FAN_OUT_SQL = "WITH counts AS (" + LOTTERY_MATCH_BACKFILL_SQL + "), " + DECODED_CTES + """
SELECT 'person' AS store, name, token, event_ts_m AS event_ts, CAST(NULL AS BIGINT) AS "count" FROM people
UNION ALL SELECT 'token', NULL, token2, event_ts, NULL FROM draws
UNION ALL SELECT 'lottery', name, token, NULL, "count" FROM counts
UNION ALL SELECT 'people_lottery', name, token, NULL, "count" FROM counts
"""
