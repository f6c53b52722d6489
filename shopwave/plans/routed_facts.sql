-- Shop changes routed by the fact rule in force, pruned to the listed columns.
WITH first_ch AS (
  SELECT value, min(msg_offset) AS msg_offset, arg_min(msg_partition, msg_offset) AS msg_partition FROM shop_binlog WHERE value IS NOT NULL GROUP BY value
), parsed_ch AS (
  SELECT msg_offset, msg_partition,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
           '{"database":"VARCHAR","table":"VARCHAR","type":"VARCHAR","ts":"VARCHAR","data":"MAP(VARCHAR, VARCHAR)","old":"MAP(VARCHAR, VARCHAR)"}') END END AS m
  FROM first_ch
), ch AS (
  SELECT msg_offset, msg_partition, m.database AS db, m."table" AS tbl, m.type AS op, TRY_CAST(m.ts AS BIGINT) AS ts,
         m.data AS data, m.old AS old
  FROM parsed_ch WHERE m.type IS NOT NULL
), rules_first AS (
  SELECT value, min(msg_offset) AS msg_offset FROM config_changes WHERE value IS NOT NULL GROUP BY value
), rules_parsed AS (
  SELECT msg_offset, CAST(value AS JSON) AS j FROM rules_first
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), rule_changes AS (
  SELECT msg_offset, j->>'op' AS op, CAST(j->>'ts_ms' AS BIGINT) AS ts_ms, j->'source'->>'table' AS rule_table,
         CASE WHEN j->>'op' = 'd' THEN j->'before' ELSE j->'after' END AS img
  FROM rules_parsed WHERE j->>'op' IS NOT NULL
), fact_rule_changes AS (
  SELECT msg_offset, op, ts_ms, img->>'source_table' AS source_table, img->>'source_type' AS source_type,
         img->>'sink_table' AS sink_table, img->>'sink_columns' AS sink_columns
  FROM rule_changes WHERE rule_table = 'table_process_dwd'
), fact_rules AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY source_table, source_type ORDER BY ts_ms, msg_offset) AS valid_to
  FROM fact_rule_changes
), routed AS (
  SELECT r.sink_table, c.ts, c.msg_offset, c.msg_partition,
         map_from_entries(list_filter(map_entries(c.data), lambda e: list_contains(string_split(r.sink_columns, ','), e.key))) AS data
  FROM ch c JOIN fact_rules r
    ON c.tbl = r.source_table AND c.op = r.source_type AND r.op IN ('r', 'c', 'u')
   AND c.ts * 1000 >= r.ts_ms AND (r.valid_to IS NULL OR c.ts * 1000 < r.valid_to)
  WHERE c.op IN ('insert', 'update', 'delete')
)
SELECT sink_table, ts, data FROM routed
