-- Share of ordered lines later refunded, per brand and order day.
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
), t AS (SELECT sink_table, row_key, data FROM dim), flat AS (
  SELECT sku.row_key AS sku_id, sku.data['sku_name'] AS sku_name, sku.data['spu_id'] AS spu_id,
         spu.data['spu_name'] AS spu_name, sku.data['tm_id'] AS tm_id, tm.data['tm_name'] AS tm_name,
         sku.data['category3_id'] AS category3_id, c3.data['name'] AS category3_name,
         c3.data['category2_id'] AS category2_id, c2.data['name'] AS category2_name,
         c2.data['category1_id'] AS category1_id, c1.data['name'] AS category1_name
  FROM (SELECT * FROM t WHERE sink_table = 'dim_sku_info') sku
  LEFT JOIN (SELECT * FROM t WHERE sink_table = 'dim_spu_info') spu ON spu.row_key = sku.data['spu_id']
  LEFT JOIN (SELECT * FROM t WHERE sink_table = 'dim_base_trademark') tm ON tm.row_key = sku.data['tm_id']
  LEFT JOIN (SELECT * FROM t WHERE sink_table = 'dim_base_category3') c3 ON c3.row_key = sku.data['category3_id']
  LEFT JOIN (SELECT * FROM t WHERE sink_table = 'dim_base_category2') c2 ON c2.row_key = c3.data['category2_id']
  LEFT JOIN (SELECT * FROM t WHERE sink_table = 'dim_base_category1') c1 ON c1.row_key = c2.data['category1_id']
), first_ch AS (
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
  FROM parsed_ch WHERE m.type IS NOT NULL AND m.database = 'shop'
), detail AS (
  SELECT data['id'] AS id, arg_max(data, msg_offset) AS d, arg_max(ts, msg_offset) AS ts,
         max(msg_offset) AS msg_offset, arg_max(msg_partition, msg_offset) AS msg_partition
  FROM ch WHERE tbl = 'order_detail' AND op = 'insert' GROUP BY data['id']
), orders AS (
  SELECT data['id'] AS order_id, arg_max(data, msg_offset) AS o
  FROM ch WHERE tbl = 'order_info' AND op = 'insert' GROUP BY data['id']
), act AS (
  SELECT data['order_detail_id'] AS id, arg_max(data, msg_offset) AS a
  FROM ch WHERE tbl = 'order_detail_activity' AND op = 'insert' GROUP BY data['order_detail_id']
), cou AS (
  SELECT data['order_detail_id'] AS id, arg_max(data, msg_offset) AS c
  FROM ch WHERE tbl = 'order_detail_coupon' AND op = 'insert' GROUP BY data['order_detail_id']
), lines AS (
  SELECT detail.id, d['order_id'] AS order_id, d['sku_id'] AS sku_id, o['user_id'] AS user_id,
         o['province_id'] AS province_id, a['activity_id'] AS activity_id, a['activity_rule_id'] AS activity_rule_id,
         c['coupon_id'] AS coupon_id, d['sku_name'] AS sku_name,
         TRY_CAST(d['order_price'] AS DECIMAL(16, 2)) AS order_price, TRY_CAST(d['sku_num'] AS BIGINT) AS sku_num,
         d['create_time'] AS create_time,
         TRY_CAST(d['split_total_amount'] AS DECIMAL(16, 2)) AS split_total_amount,
         TRY_CAST(d['split_activity_amount'] AS DECIMAL(16, 2)) AS split_activity_amount,
         TRY_CAST(d['split_coupon_amount'] AS DECIMAL(16, 2)) AS split_coupon_amount, ts,
         detail.msg_offset, detail.msg_partition
  FROM detail JOIN orders ON d['order_id'] = orders.order_id
  LEFT JOIN act ON act.id = detail.id LEFT JOIN cou ON cou.id = detail.id
), refund_keys AS (
  SELECT DISTINCT data['order_id'] AS order_id, data['sku_id'] AS sku_id FROM ch
  WHERE tbl = 'order_refund_info' AND op = 'insert'
), marked AS (
  SELECT DATE '1970-01-01' + CAST(floor((ts * 1000 + 28800000) / 86400000) AS INTEGER) AS cur_date, f.tm_id, f.tm_name, r.order_id IS NOT NULL AS refunded
  FROM lines l LEFT JOIN refund_keys r ON r.order_id = l.order_id AND r.sku_id = l.sku_id
  LEFT JOIN flat f ON f.sku_id = l.sku_id
)
SELECT cur_date, tm_id, max(tm_name) AS tm_name, count(*) AS order_lines, count(*) FILTER (WHERE refunded) AS refunded_lines,
       (count(*) FILTER (WHERE refunded)) / count(*) AS refund_rate
FROM marked GROUP BY cur_date, tm_id
