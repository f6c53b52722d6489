-- Versions of the dimension and fact rules with the span each was in force.
WITH rules_first AS (
  SELECT value, min(msg_offset) AS msg_offset FROM config_changes WHERE value IS NOT NULL GROUP BY value
), rules_parsed AS (
  SELECT msg_offset, CAST(value AS JSON) AS j FROM rules_first
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), rule_changes AS (
  SELECT msg_offset, j->>'op' AS op, CAST(j->>'ts_ms' AS BIGINT) AS ts_ms, j->'source'->>'table' AS rule_table,
         CASE WHEN j->>'op' = 'd' THEN j->'before' ELSE j->'after' END AS img
  FROM rules_parsed WHERE j->>'op' IS NOT NULL
), keyed AS (
  SELECT msg_offset, op, ts_ms, rule_table, img->>'source_table' AS source_table,
         CASE WHEN rule_table = 'table_process_dwd' THEN img->>'source_type' END AS source_type,
         img->>'sink_table' AS sink_table, img->>'sink_columns' AS sink_columns,
         CASE WHEN rule_table = 'table_process_dim' THEN img->>'sink_row_key' END AS sink_row_key
  FROM rule_changes WHERE rule_table IN ('table_process_dim', 'table_process_dwd')
), spans AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY rule_table, source_table, source_type ORDER BY ts_ms, msg_offset) AS next_ms
  FROM keyed
)
SELECT rule_table, source_table, source_type, sink_table, sink_columns, sink_row_key,
       make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(next_ms * 1000) AS valid_to
FROM spans WHERE op IN ('r', 'c', 'u')
