"""Expected-result SQL (DuckDB dialect) stating what the feed queries return.

Tests run these over the same Parquet tables, registered as views under their table names,
and compare them with the Spark jobs.  The common table expressions spell out the payload
rules once: strict UTF-8 JSON objects, case-sensitive fields, a token only when it is a JSON
integer within 32 bits, a numeric name kept as its text.
"""

# Distinct messages of both topics with their payload as text (NULL when not UTF-8), and
# the decoded person and draw rows.
DECODED_CTES = """
pf AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value, "timestamp"
  FROM person_feed
),
tf AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value, "timestamp"
  FROM token_feed
),
pj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM (SELECT *, try(decode(value)) AS txt FROM pf)
),
tj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM (SELECT *, try(decode(value)) AS txt FROM tf)
),
people AS (
  SELECT topic, partition, "offset",
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name')
         WHEN json_type(j, '$.name') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract(j, '$.name') AS VARCHAR) END AS name,
    CASE WHEN json_type(j, '$.token') IN ('BIGINT', 'UBIGINT')
              AND CAST(json_extract(j, '$.token') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
           THEN CAST(json_extract(j, '$.token') AS INTEGER) END AS token,
    "timestamp" AS event_ts_m
  FROM pj
),
draws AS (
  SELECT topic, partition, "offset",
    CASE WHEN json_type(j, '$.token') IN ('BIGINT', 'UBIGINT')
              AND CAST(json_extract(j, '$.token') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
           THEN CAST(json_extract(j, '$.token') AS INTEGER) END AS token2,
    "timestamp" AS event_ts
  FROM tj
)
"""

DECODE_PERSON_MESSAGES_SQL = "WITH " + DECODED_CTES + """
SELECT topic, partition, "offset", name, token, event_ts_m FROM people
"""

DECODE_TOKEN_MESSAGES_SQL = "WITH " + DECODED_CTES + """
SELECT topic, partition, "offset", token2, event_ts FROM draws
"""

FEED_REDELIVERED_MESSAGES_SQL = """
SELECT topic, partition, "offset", COUNT(*) AS copies
FROM (SELECT topic, partition, "offset" FROM person_feed
      UNION ALL SELECT topic, partition, "offset" FROM token_feed)
GROUP BY topic, partition, "offset"
HAVING COUNT(*) > 1
"""

# The first failing rule of each distinct message, or NULL when it passes.
REASONED_CTES = DECODED_CTES + """,
reasoned AS (
  SELECT topic, partition, "offset", "timestamp",
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
         WHEN txt IS NULL OR NOT json_valid(txt) THEN 'not_json'
         WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(txt, '$.name'), 'NULL') = 'NULL'
           OR coalesce(json_type(txt, '$.token'), 'NULL') = 'NULL' THEN 'missing_field'
         WHEN json_type(txt, '$.token') NOT IN ('BIGINT', 'UBIGINT')
           OR CAST(json_extract(txt, '$.token') AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
           OR json_type(txt, '$.name') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
           THEN 'bad_type' END AS reason
  FROM pj
  UNION ALL
  SELECT topic, partition, "offset", "timestamp",
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
         WHEN txt IS NULL OR NOT json_valid(txt) THEN 'not_json'
         WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(txt, '$.token'), 'NULL') = 'NULL' THEN 'missing_field'
         WHEN json_type(txt, '$.token') NOT IN ('BIGINT', 'UBIGINT')
           OR CAST(json_extract(txt, '$.token') AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
           THEN 'bad_type' END AS reason
  FROM tj
)
"""

MALFORMED_PAYLOAD_QUARANTINE_SQL = "WITH " + REASONED_CTES + """
SELECT topic, partition, "offset", reason FROM reasoned WHERE reason IS NOT NULL
"""

OFFSET_GAP_REPORT_SQL = """
WITH present AS (
  SELECT DISTINCT topic, partition, "offset" FROM person_feed
  UNION SELECT DISTINCT topic, partition, "offset" FROM token_feed
), nexts AS (
  SELECT topic, partition, "offset",
         lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt
  FROM present
)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end,
       CAST(nxt - "offset" - 1 AS BIGINT) AS missing
FROM nexts WHERE nxt - "offset" > 1
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, partition, "offset", epoch_us("timestamp") AS us FROM person_feed
  UNION SELECT DISTINCT topic, partition, "offset", epoch_us("timestamp") AS us FROM token_feed
), prior AS (
  SELECT topic, us, max(us) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_us
  FROM msgs
), late AS (
  SELECT topic, greatest(coalesce(prev_us - us, 0), 0) AS l FROM prior
)
SELECT topic,
  CASE WHEN l = 0 THEN 'none' WHEN l <= 600000000 THEN 'up_to_10m'
       WHEN l <= 3600000000 THEN '10m_to_1h' ELSE 'over_1h' END AS bucket,
  COUNT(*) AS messages
FROM late GROUP BY ALL
"""

FEED_QUALITY_HOURLY_SQL = "WITH " + REASONED_CTES + """,
copies AS (
  SELECT topic, partition, "offset", COUNT(*) AS n FROM (
    SELECT topic, partition, "offset" FROM person_feed
    UNION ALL SELECT topic, partition, "offset" FROM token_feed)
  GROUP BY ALL
)
SELECT r.topic, to_timestamp(floor(epoch_us(r."timestamp") / 3600000000) * 3600) AS hour,
  CAST(sum(c.n) AS BIGINT) AS rows, COUNT(*) AS messages,
  CAST(sum(c.n) - COUNT(*) AS BIGINT) AS repeated,
  COUNT(*) FILTER (WHERE r.reason IS NOT NULL) AS malformed
FROM reasoned r JOIN copies c USING (topic, partition, "offset")
GROUP BY ALL
"""

PERSON_FEED_LATEST_FIRST_SQL = "WITH " + DECODED_CTES + """
SELECT name, token, event_ts_m FROM people ORDER BY event_ts_m DESC
"""

TOKEN_FEED_LATEST_FIRST_SQL = "WITH " + DECODED_CTES + """
SELECT token2, event_ts FROM draws ORDER BY event_ts DESC
"""

VALID_PERSON_MESSAGES_SQL = "WITH " + REASONED_CTES + """
SELECT p.topic, p.partition, p."offset", p.name, p.token, p.event_ts_m
FROM people p JOIN reasoned r USING (topic, partition, "offset")
WHERE r.reason IS NULL
"""

VALID_DRAW_MESSAGES_SQL = "WITH " + REASONED_CTES + """
SELECT d.topic, d.partition, d."offset", d.token2, d.event_ts
FROM draws d JOIN reasoned r USING (topic, partition, "offset")
WHERE r.reason IS NULL
"""
