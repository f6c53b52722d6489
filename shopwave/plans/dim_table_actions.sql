-- Create and drop actions demanded by dimension rule changes.
WITH rules_first AS (
  SELECT value, min(msg_offset) AS msg_offset FROM config_changes WHERE value IS NOT NULL GROUP BY value
), rules_parsed AS (
  SELECT msg_offset, CAST(value AS JSON) AS j FROM rules_first
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), msgs AS (
  SELECT msg_offset, j->>'op' AS op, CAST(j->>'ts_ms' AS BIGINT) AS ts_ms,
         j->'before'->>'sink_table' AS before_table, j->'after'->>'sink_table' AS after_table
  FROM rules_parsed WHERE (j->'source'->>'table') = 'table_process_dim' AND (j->>'op') IS NOT NULL
)
SELECT make_timestamp(ts_ms * 1000) AS at, 0 AS seq, after_table AS sink_table, 'create' AS action FROM msgs WHERE op IN ('r', 'c')
UNION ALL
SELECT make_timestamp(ts_ms * 1000), 0, before_table, 'drop' FROM msgs WHERE op IN ('d', 'u')
UNION ALL
SELECT make_timestamp(ts_ms * 1000), 1, after_table, 'create' FROM msgs WHERE op = 'u'
