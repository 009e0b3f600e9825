"""Expected-result SQL (DuckDB dialect) for the classes of roster members over time."""

from keelson.plans.feed_sql import DECODED_CTES

PERSON_CLASS_AT_SEND_SQL = "WITH " + DECODED_CTES + """,
first_class AS (SELECT Name, max(Class) AS Class FROM roster WHERE Name IS NOT NULL GROUP BY Name),
latest AS (
  SELECT p.topic, p.partition, p."offset",
         arg_max({'Class': c.Class}, (c.changed_at, c.change_id)) AS setting
  FROM people p JOIN roster_changes c ON c.Name = p.name AND c.changed_at <= p.event_ts_m GROUP BY ALL
)
SELECT p.topic, p.partition, p."offset", p.name, p.event_ts_m,
       CASE WHEN l.setting IS NOT NULL THEN l.setting.Class ELSE f.Class END AS class_at_send
FROM people p LEFT JOIN latest l USING (topic, partition, "offset") LEFT JOIN first_class f ON f.Name = p.name
"""

ROSTER_CLASS_HISTORY_SQL = """
WITH settings AS (
  SELECT Name, max(Class) AS Class, CAST(NULL AS TIMESTAMPTZ) AS changed_at FROM roster
  WHERE Name IS NOT NULL GROUP BY Name
  UNION ALL
  SELECT Name, Class, changed_at FROM roster_changes WHERE Name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Name, changed_at ORDER BY change_id DESC) = 1
), starts AS (
  SELECT * FROM settings
  WINDOW w AS (PARTITION BY Name ORDER BY changed_at NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR Class IS DISTINCT FROM lag(Class) OVER w
)
SELECT Name, Class, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
       lead(changed_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY Name ORDER BY changed_at NULLS FIRST)
"""
