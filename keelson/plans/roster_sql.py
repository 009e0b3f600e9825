"""Expected-result SQL (DuckDB dialect) for the roster table jobs and the landed-file scans."""

# Versions of the roster table: 0 as given, 1 with Class 8 set to 10, 2 with the change set
# merged (newest change per non-NULL Name; NULL-Name changes insert).
ROSTER_VERSION_CTES = """
v0 AS (SELECT Name, Class FROM roster),
v1 AS (SELECT Name, CASE WHEN Class = 8 THEN 10 ELSE Class END AS Class FROM v0),
latest AS (
  SELECT Name, Class FROM (
    SELECT Name, Class, row_number() OVER (PARTITION BY Name ORDER BY change_id DESC) AS rn
    FROM roster_changes WHERE Name IS NOT NULL) WHERE rn = 1
),
v2 AS (
  SELECT t.Name, CASE WHEN l.Name IS NOT NULL THEN l.Class ELSE t.Class END AS Class
  FROM v1 t LEFT JOIN latest l ON t.Name = l.Name
  UNION ALL
  SELECT l.Name, l.Class FROM latest l WHERE NOT EXISTS (SELECT 1 FROM v1 t WHERE t.Name = l.Name)
  UNION ALL
  SELECT Name, Class FROM roster_changes WHERE Name IS NULL
)
"""

ROSTER_CREATE_SNAPSHOT_SQL = "SELECT Name, Class FROM roster"
ROSTER_APPEND_NAMED_SQL = "SELECT Name, Class FROM roster UNION ALL SELECT Name, Class FROM roster"
ROSTER_UPDATE_CLASS_SQL = "WITH " + ROSTER_VERSION_CTES + "SELECT * FROM v1"
ROSTER_MERGE_CHANGES_SQL = """
WITH v0 AS (SELECT Name, Class FROM roster),
latest AS (
  SELECT Name, Class FROM (
    SELECT Name, Class, row_number() OVER (PARTITION BY Name ORDER BY change_id DESC) AS rn
    FROM roster_changes WHERE Name IS NOT NULL) WHERE rn = 1
)
SELECT t.Name, CASE WHEN l.Name IS NOT NULL THEN l.Class ELSE t.Class END AS Class
FROM v0 t LEFT JOIN latest l ON t.Name = l.Name
UNION ALL
SELECT l.Name, l.Class FROM latest l WHERE NOT EXISTS (SELECT 1 FROM v0 t WHERE t.Name = l.Name)
UNION ALL
SELECT Name, Class FROM roster_changes WHERE Name IS NULL
"""
ROSTER_READ_VERSION_SQL = "WITH " + ROSTER_VERSION_CTES + """
SELECT CAST(0 AS BIGINT) AS version, * FROM v0
UNION ALL SELECT CAST(1 AS BIGINT), * FROM v1
UNION ALL SELECT CAST(2 AS BIGINT), * FROM v2
"""
ROSTER_RESTORE_VERSION_SQL = "SELECT Name, Class FROM roster"
ROSTER_VERSION_DIFF_SQL = "WITH " + ROSTER_VERSION_CTES + """,
net AS (
  SELECT Name, Class, sum(d) AS n FROM (
    SELECT Name, Class, 1 AS d FROM v2 UNION ALL SELECT Name, Class, -1 AS d FROM v1)
  GROUP BY Name, Class
)
SELECT CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, Name, Class,
       CAST(abs(n) AS BIGINT) AS rows
FROM net WHERE n <> 0
"""
ROSTER_ZORDER_CLUSTER_SQL = "SELECT Name, Class FROM roster"
ROSTER_VACUUM_SQL = "WITH " + ROSTER_VERSION_CTES + "SELECT * FROM v2"
ROSTER_EXTERNAL_COPY_SQL = "WITH " + ROSTER_VERSION_CTES + "SELECT * FROM v1"
ROSTER_LIVE_VIEW_SQL = "WITH " + ROSTER_VERSION_CTES + "SELECT * FROM v2"
ROSTER_CLASS_COUNTS_SQL = "SELECT Class, COUNT(*) AS rows FROM roster GROUP BY Class"

# Lines of the raw JSON-lines files (directly in other-data/), blank ones skipped.
JSON_LINE_CTES = r"""
jl AS (
  SELECT path, modified_at, line_no, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
  FROM landing_files
  WHERE regexp_matches(path, '^other-data/[^/]*\.json$') AND line_no > 0
    AND line IS NOT NULL AND trim(line) <> ''
)
"""
JSON_GLOB_SCAN_SQL = "WITH " + JSON_LINE_CTES + """
SELECT
  CASE WHEN is_obj THEN json_extract_string(line, '$.Class') END AS Class,
  CASE WHEN is_obj THEN json_extract_string(line, '$.Name') END AS Name,
  CASE WHEN is_obj THEN CAST(json_extract(line, '$.tags') AS VARCHAR[]) END AS tags,
  CASE WHEN is_obj AND json_type(line, '$.meta') = 'OBJECT' THEN struct_pack(
         score := CAST(json_extract(line, '$.meta.score') AS DOUBLE),
         src := json_extract_string(line, '$.meta.src')) END AS meta,
  CASE WHEN NOT is_obj THEN line END AS _corrupt_record
FROM jl
"""
JSON_TO_TABLE_CONVERT_SQL = JSON_GLOB_SCAN_SQL

JSON_RECORDS_ROSTER_UPSERT_SQL = "WITH " + JSON_LINE_CTES + r""",
recs AS (
  SELECT json_extract_string(line, '$.Name') AS Name,
         CAST(json_extract_string(line, '$.Class') AS BIGINT) AS Class,
         modified_at, path, line_no
  FROM jl
  WHERE is_obj AND json_type(line, '$.Name') = 'VARCHAR'
    AND ((json_type(line, '$.Class') IN ('BIGINT', 'UBIGINT'))
         OR (json_type(line, '$.Class') = 'VARCHAR'
             AND regexp_matches(json_extract_string(line, '$.Class'), '^[0-9]+$')))
),
latest AS (
  SELECT Name, Class FROM (
    SELECT Name, Class, row_number() OVER (PARTITION BY Name
             ORDER BY modified_at DESC, path DESC, line_no DESC) AS rn FROM recs) WHERE rn = 1
)
SELECT t.Name, CASE WHEN l.Name IS NOT NULL THEN l.Class ELSE t.Class END AS Class
FROM roster t LEFT JOIN latest l ON t.Name = l.Name
UNION ALL
SELECT l.Name, l.Class FROM latest l WHERE NOT EXISTS (SELECT 1 FROM roster t WHERE t.Name = l.Name)
"""

LANDING_FILE_INVENTORY_SQL = """
SELECT path,
       CAST(sum(CASE WHEN line_no > 0 THEN octet_length(encode(coalesce(line, ''))) + 1 ELSE 0 END)
            AS BIGINT) AS size,
       max(modified_at) AS modified_at
FROM landing_files GROUP BY path
"""

LOTTERY_RETRIED_BATCHES_SQL = r"""
WITH exp AS (
  SELECT CAST(regexp_extract(path, '^lottery/batch_id=([0-9]+)/', 1) AS BIGINT) AS batch_id,
         path, line_no, line
  FROM landing_files WHERE regexp_matches(path, '^lottery/batch_id=[^/]*/[^/]*\.csv$')
), files AS (
  SELECT batch_id, path, string_agg(coalesce(line, '<NULL>'), chr(10) ORDER BY line_no) AS body
  FROM exp GROUP BY batch_id, path
)
SELECT batch_id, CAST(COUNT(*) AS INTEGER) AS files, COUNT(DISTINCT body) = 1 AS same_content
FROM files GROUP BY batch_id HAVING COUNT(*) > 1
"""

# Raw CSV lines split into fields: a quoted run ("" for a quote) or a run without commas.
CSV_FIELD_CTES = r"""
cl AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS body
  FROM landing_files
  WHERE regexp_matches(path, '^other-data/[^/]*\.csv$') AND line_no > 0 AND line IS NOT NULL
),
cf AS (
  SELECT path, line_no,
         regexp_extract_all(body, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM cl
)
"""
CSV_GLOB_SCAN_SQL = "WITH " + CSV_FIELD_CTES + r"""
SELECT path, line_no, CAST(i - 1 AS INTEGER) AS field_no,
  CASE WHEN f = '' THEN NULL
       WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
         THEN replace(f[2:length(f) - 1], '""', '"')
       ELSE f END AS value
FROM (SELECT path, line_no, unnest(fields) AS f, generate_subscripts(fields, 1) AS i FROM cf)
"""
CSV_WIDTH_PROFILE_SQL = "WITH " + CSV_FIELD_CTES + """
SELECT path, CAST(len(fields) AS INTEGER) AS width, COUNT(*) AS lines FROM cf GROUP BY ALL
"""

JSON_SCHEMA_DRIFT_REPORT_SQL = r"""
WITH objs AS (
  SELECT path, line_no, line FROM landing_files
  WHERE regexp_matches(path, '^other-data/[^/]*\.json$') AND line IS NOT NULL
    AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), kv AS (
  SELECT path, line_no, line, unnest(json_keys(line)) AS field FROM objs
)
SELECT path, field,
  CASE json_type(line, '$."' || field || '"')
       WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
       WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean'
       WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' END AS json_type,
  COUNT(DISTINCT line_no) AS lines
FROM kv GROUP BY ALL
"""

# Matches on trimmed, lower-cased names, after Class 8 became 10.
ROSTER_NAMED_UPKEEP_SQL = """
WITH v1 AS (
  SELECT Name, CASE WHEN Class = 8 THEN 10 ELSE Class END AS Class, lower(trim(Name, ' ')) AS handle FROM roster
), latest AS (
  SELECT lower(trim(Name, ' ')) AS handle, arg_max(Name, change_id) AS Name,
         arg_max({'Class': Class}, change_id).Class AS Class
  FROM roster_changes WHERE Name IS NOT NULL GROUP BY 1
)
SELECT t.Name, CASE WHEN l.handle IS NOT NULL THEN l.Class ELSE t.Class END AS Class
FROM v1 t LEFT JOIN latest l ON t.handle = l.handle
UNION ALL
SELECT Name, Class FROM latest l WHERE NOT EXISTS (SELECT 1 FROM v1 t WHERE t.handle = l.handle)
UNION ALL
SELECT Name, Class FROM roster_changes WHERE Name IS NULL
"""
