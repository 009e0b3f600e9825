"""Expected-result SQL (DuckDB dialect) stating what the matching queries return.

Written the plain way, as a band join on token and time, so it checks the bucketed Spark
plans against an independent formulation.
"""

from keelson.plans.feed_sql import DECODED_CTES

# Person messages with their number of draws within 5 minutes, edges included.
MATCHED_CTES = DECODED_CTES + """,
matched AS (
  SELECT p.topic, p.partition, p."offset", p.name, p.token, p.event_ts_m,
         COUNT(d.token2) AS matches
  FROM people p LEFT JOIN draws d
    ON p.token = d.token2
   AND d.event_ts BETWEEN p.event_ts_m - INTERVAL 5 MINUTE AND p.event_ts_m + INTERVAL 5 MINUTE
  GROUP BY ALL
)
"""

LOTTERY_MATCH_BACKFILL_SQL = "WITH " + MATCHED_CTES + """
SELECT name, token, CAST(sum(greatest(matches, 1)) AS BIGINT) AS "count"
FROM matched
GROUP BY floor(epoch_us(event_ts_m) / 120000000), name, token
"""

LOTTERY_MATCH_WINDOWS_SQL = "WITH " + MATCHED_CTES + """
SELECT to_timestamp(floor(epoch_us(event_ts_m) / 120000000) * 120) AS window_start,
       to_timestamp(floor(epoch_us(event_ts_m) / 120000000) * 120 + 120) AS window_end,
       name, token,
       CAST(sum(greatest(matches, 1)) AS BIGINT) AS "count",
       CAST(sum(matches) AS BIGINT) AS matches
FROM matched GROUP BY ALL
"""

MATCH_PAIRS_BACKFILL_SQL = "WITH " + DECODED_CTES + """
SELECT p.partition AS person_partition, p."offset" AS person_offset, p.name, p.token,
       p.event_ts_m, d.partition AS draw_partition, d."offset" AS draw_offset, d.event_ts
FROM people p LEFT JOIN draws d
  ON p.token = d.token2
 AND d.event_ts BETWEEN p.event_ts_m - INTERVAL 5 MINUTE AND p.event_ts_m + INTERVAL 5 MINUTE
"""

UNMATCHED_PERSON_MESSAGES_SQL = "WITH " + MATCHED_CTES + """
SELECT partition, "offset", name, token, event_ts_m FROM matched WHERE matches = 0
"""

MATCH_RATE_BY_TOKEN_SQL = "WITH " + MATCHED_CTES + """
SELECT token, COUNT(*) AS person_messages,
       COUNT(*) FILTER (WHERE matches > 0) AS matched_messages,
       CAST(sum(matches) AS BIGINT) AS pairs
FROM matched WHERE token IS NOT NULL GROUP BY token
"""

HOURLY_MATCH_TOTALS_SQL = "WITH " + MATCHED_CTES + """
SELECT to_timestamp(floor(epoch_us(event_ts_m) / 3600000000) * 3600) AS hour,
       COUNT(*) AS person_messages,
       COUNT(*) FILTER (WHERE matches > 0) AS matched_messages,
       CAST(sum(matches) AS BIGINT) AS pairs
FROM matched GROUP BY ALL
"""

CONTACTS_MATCH_SUMMARY_SQL = "WITH " + MATCHED_CTES + """
SELECT c.contact_id, c.handle,
       COUNT(m.name) AS messages,
       COUNT(m.name) FILTER (WHERE m.matches > 0) AS matched
FROM contacts c LEFT JOIN matched m ON c.handle = m.name
GROUP BY c.contact_id, c.handle
"""

MATCH_OFFSET_HISTOGRAM_SQL = "WITH " + DECODED_CTES + """
SELECT CAST(30 * floor((epoch_us(d.event_ts) - epoch_us(p.event_ts_m)) / 30000000.0) AS INTEGER)
         AS bin_start,
       COUNT(*) AS pairs
FROM people p JOIN draws d
  ON p.token = d.token2
 AND d.event_ts BETWEEN p.event_ts_m - INTERVAL 5 MINUTE AND p.event_ts_m + INTERVAL 5 MINUTE
GROUP BY ALL
"""

TOKEN_WINDOW_COUNTS_SQL = "WITH " + DECODED_CTES + """
SELECT to_timestamp(floor(epoch_us(event_ts) / 120000000) * 120) AS window_start,
       to_timestamp(floor(epoch_us(event_ts) / 120000000) * 120 + 120) AS window_end,
       token2 AS token, COUNT(*) AS draws
FROM draws GROUP BY ALL
"""

PERSON_WINDOW_COUNTS_SQL = "WITH " + DECODED_CTES + """
SELECT to_timestamp(floor(epoch_us(event_ts_m) / 120000000) * 120) AS window_start,
       to_timestamp(floor(epoch_us(event_ts_m) / 120000000) * 120 + 120) AS window_end,
       name, token, COUNT(*) AS messages
FROM people GROUP BY ALL
"""

HOT_TOKEN_TOP_K_SQL = "WITH " + DECODED_CTES + """,
per_day AS (
  SELECT CAST(to_timestamp(floor(epoch_us(event_ts) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE)
           AS day, token2 AS token, COUNT(*) AS draws
  FROM draws WHERE token2 IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY draws DESC, token) AS INTEGER) AS rank,
         token, draws
  FROM per_day
)
SELECT * FROM ranked WHERE rank <= 10
"""

HANDLE_VARIANT_REPORT_SQL = "WITH " + DECODED_CTES + """,
per_name AS (SELECT name, COUNT(*) AS n FROM people WHERE name IS NOT NULL GROUP BY name)
SELECT lower(trim(name, ' ')) AS handle, COUNT(*) AS spellings, CAST(sum(n) AS BIGINT) AS messages
FROM per_name GROUP BY 1 HAVING COUNT(*) >= 2
"""

CONTACT_FULL_NAME_SQL = """
SELECT contact_id, first_name || ' ' || last_name AS full_name FROM contacts
"""

DAILY_WINNER_LIST_SQL = "WITH " + MATCHED_CTES + """
SELECT CAST(make_timestamp(epoch_us(event_ts_m)) AS DATE) AS day, c.contact_id,
       c.first_name || ' ' || c.last_name AS full_name,
       min(event_ts_m) AS first_win_ts, arg_min(token, (event_ts_m, token)) AS token
FROM matched m JOIN contacts c ON c.handle = m.name
WHERE matches > 0 GROUP BY ALL
"""

# Match counts over all arrived messages and over those that the watermark had not passed.
MATCH_COUNT_CORRECTIONS_SQL = "WITH " + DECODED_CTES + """,
p AS (
  SELECT people.*, epoch_us(arrived_at) // 120000000 AS batch
  FROM people JOIN person_arrivals USING (topic, partition, "offset")
), d AS (
  SELECT draws.*, epoch_us(arrived_at) // 120000000 AS batch
  FROM draws JOIN token_arrivals USING (topic, partition, "offset")
), latest AS (
  SELECT batch, max(p) AS p, max(d) AS d FROM (
    SELECT batch, epoch_us(event_ts_m) AS p, NULL AS d FROM p UNION ALL SELECT batch, NULL, epoch_us(event_ts) FROM d)
  GROUP BY batch
), seen AS (
  SELECT batch, max(p) OVER w AS p, max(d) OVER w AS d FROM latest
  WINDOW w AS (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), marks AS (
  SELECT batch, CASE WHEN p IS NOT NULL AND d IS NOT NULL THEN least(p, d) // 1000 * 1000 - 600000000 END AS passed
  FROM seen
), pm AS (
  SELECT p.*, coalesce(epoch_us(event_ts_m) <= passed, false) AS late FROM p LEFT JOIN marks USING (batch)
), dm AS (
  SELECT d.*, coalesce(epoch_us(event_ts) <= passed, false) AS late FROM d LEFT JOIN marks USING (batch)
), counted AS (
  SELECT pm.topic, pm.partition, pm."offset", pm.name, pm.token, pm.event_ts_m, pm.late,
         count(dm.token2) AS matches, count(dm.token2) FILTER (WHERE NOT dm.late) AS kept
  FROM pm LEFT JOIN dm ON pm.token = dm.token2
   AND dm.event_ts BETWEEN pm.event_ts_m - INTERVAL 5 MINUTE AND pm.event_ts_m + INTERVAL 5 MINUTE
  GROUP BY ALL
)
SELECT to_timestamp(floor(epoch_us(event_ts_m) / 120000000) * 120) AS window_start, name, token,
       CAST(coalesce(sum(greatest(kept, 1)) FILTER (WHERE NOT late), 0) AS BIGINT) AS streamed_count,
       CAST(sum(greatest(matches, 1)) AS BIGINT) AS final_count
FROM counted GROUP BY ALL HAVING streamed_count <> final_count
"""
