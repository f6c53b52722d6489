-- Comment inserts with the name of their appraisal code.
WITH first_snap AS (
  SELECT value, min(msg_offset) AS msg_offset FROM shop_snapshot WHERE value IS NOT NULL GROUP BY value
), parsed_snap AS (
  SELECT msg_offset,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
           '{"database":"VARCHAR","table":"VARCHAR","type":"VARCHAR","ts":"VARCHAR","data":"MAP(VARCHAR, VARCHAR)","old":"MAP(VARCHAR, VARCHAR)"}') END END AS m
  FROM first_snap
), snap AS (
  SELECT msg_offset, m.database AS db, m."table" AS tbl, m.type AS op, TRY_CAST(m.ts AS BIGINT) AS ts,
         m.data AS data, m.old AS old
  FROM parsed_snap WHERE m.type IS NOT NULL
), first_bin AS (
  SELECT value, min(msg_offset) AS msg_offset FROM shop_binlog WHERE value IS NOT NULL GROUP BY value
), parsed_bin AS (
  SELECT msg_offset,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
           '{"database":"VARCHAR","table":"VARCHAR","type":"VARCHAR","ts":"VARCHAR","data":"MAP(VARCHAR, VARCHAR)","old":"MAP(VARCHAR, VARCHAR)"}') END END AS m
  FROM first_bin
), bin AS (
  SELECT msg_offset, m.database AS db, m."table" AS tbl, m.type AS op, TRY_CAST(m.ts AS BIGINT) AS ts,
         m.data AS data, m.old AS old
  FROM parsed_bin WHERE m.type IS NOT NULL
), rules_first AS (
  SELECT value, min(msg_offset) AS msg_offset FROM config_changes WHERE value IS NOT NULL GROUP BY value
), rules_parsed AS (
  SELECT msg_offset, CAST(value AS JSON) AS j FROM rules_first
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), rule_changes AS (
  SELECT msg_offset, j->>'op' AS op, CAST(j->>'ts_ms' AS BIGINT) AS ts_ms, j->'source'->>'table' AS rule_table,
         CASE WHEN j->>'op' = 'd' THEN j->'before' ELSE j->'after' END AS img
  FROM rules_parsed WHERE j->>'op' IS NOT NULL
), dim_rule_changes AS (
  SELECT msg_offset, op, ts_ms, img->>'source_table' AS source_table, img->>'sink_table' AS sink_table,
         img->>'sink_columns' AS sink_columns, img->>'sink_row_key' AS sink_row_key
  FROM rule_changes WHERE rule_table = 'table_process_dim'
), dim_rules AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY source_table ORDER BY ts_ms, msg_offset) AS valid_to
  FROM dim_rule_changes
), all_changes AS (
  SELECT 0 AS src, * FROM snap UNION ALL SELECT 1 AS src, * FROM bin
), data_changes AS (
  SELECT * FROM all_changes
  WHERE db = 'shop' AND op IN ('bootstrap-insert', 'insert', 'update', 'delete') AND data IS NOT NULL
), routed AS (
  SELECT c.*, r.sink_table, r.sink_columns, c.data[r.sink_row_key] AS row_key
  FROM data_changes c JOIN dim_rules r
    ON c.tbl = r.source_table AND r.op IN ('r', 'c', 'u')
   AND c.ts * 1000 >= r.ts_ms AND (r.valid_to IS NULL OR c.ts * 1000 < r.valid_to)
), sequenced AS (
  SELECT *, row_number() OVER (PARTITION BY sink_table, row_key ORDER BY ts, src, msg_offset) AS seq
  FROM routed WHERE row_key IS NOT NULL
), keys AS (
  SELECT sink_table, row_key, max(seq) FILTER (WHERE op = 'delete') AS last_del,
         max(seq) FILTER (WHERE op <> 'delete') AS last_put
  FROM sequenced GROUP BY sink_table, row_key
), cells AS (
  SELECT s.sink_table, s.row_key, e.key AS col, e.value AS val, s.seq
  FROM (SELECT *, unnest(map_entries(data)) AS e FROM sequenced WHERE op <> 'delete') s
  JOIN keys k USING (sink_table, row_key)
  WHERE e.value IS NOT NULL AND list_contains(string_split(s.sink_columns, ','), e.key)
    AND s.seq > coalesce(k.last_del, 0)
), latest AS (
  SELECT sink_table, row_key, col, arg_max(val, seq) AS val FROM cells GROUP BY sink_table, row_key, col
), dim AS (
  SELECT k.sink_table, k.row_key,
         coalesce(map_from_entries(list({'key': l.col, 'value': l.val}) FILTER (WHERE l.col IS NOT NULL)),
                  MAP {}) AS data
  FROM keys k LEFT JOIN latest l USING (sink_table, row_key)
  WHERE k.last_put > coalesce(k.last_del, 0)
  GROUP BY k.sink_table, k.row_key
), dic AS (SELECT row_key AS code, data['dic_name'] AS name FROM dim WHERE sink_table = 'dim_base_dic'), first_ch AS (
  SELECT value, min(msg_offset) AS msg_offset FROM shop_binlog WHERE value IS NOT NULL GROUP BY value
), parsed_ch AS (
  SELECT msg_offset,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
           '{"database":"VARCHAR","table":"VARCHAR","type":"VARCHAR","ts":"VARCHAR","data":"MAP(VARCHAR, VARCHAR)","old":"MAP(VARCHAR, VARCHAR)"}') END END AS m
  FROM first_ch
), ch AS (
  SELECT msg_offset, m.database AS db, m."table" AS tbl, m.type AS op, TRY_CAST(m.ts AS BIGINT) AS ts,
         m.data AS data, m.old AS old
  FROM parsed_ch WHERE m.type IS NOT NULL AND m.database = 'shop'
), comments AS (
  SELECT data['id'] AS id, arg_max(data, msg_offset) AS d FROM ch
  WHERE tbl = 'comment_info' AND op = 'insert' GROUP BY data['id']
)
SELECT id, d['user_id'] AS user_id, d['nick_name'] AS nick_name, d['sku_id'] AS sku_id, d['spu_id'] AS spu_id,
       d['order_id'] AS order_id, d['appraise'] AS appraise_code, dic.name AS appraise_name,
       d['comment_txt'] AS comment_txt, d['create_time'] AS create_time
FROM comments JOIN dic ON dic.code = d['appraise']
