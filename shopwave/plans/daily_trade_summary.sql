-- Daily totals of the user and trade window metrics.
WITH lw AS (
WITH first AS (
  SELECT value, min(msg_offset) AS msg_offset, arg_min(msg_partition, msg_offset) AS msg_partition
  FROM app_log WHERE value IS NOT NULL GROUP BY value
), obj AS (
  SELECT msg_offset, msg_partition, CAST(value AS JSON) AS j FROM first
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), rec AS (
  SELECT msg_offset, msg_partition, j,
         CASE WHEN json_type(j->'ts') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'ts' AS BIGINT) END AS ts,
         j->'common'->>'mid' AS mid
  FROM obj WHERE json_type(j->'common') = 'OBJECT'
), valid AS (
  SELECT *, j->'common'->>'is_new' AS is_new_raw,
         DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS day
  FROM rec WHERE ts IS NOT NULL AND mid IS NOT NULL AND length(mid) > 0
), newday AS (
  SELECT mid, min(day) AS new_day FROM valid WHERE is_new_raw = '1' GROUP BY mid
), repaired AS (
  SELECT v.*, CASE WHEN v.is_new_raw = '1' AND v.day = n.new_day THEN '1'
                   WHEN v.is_new_raw = '1' THEN '0' ELSE v.is_new_raw END AS is_new
  FROM valid v LEFT JOIN newday n USING (mid)
), pages AS (
  SELECT msg_offset, msg_partition, mid, j->'common'->>'sid' AS sid, j->'common'->>'uid' AS uid,
         j->'common'->>'ar' AS ar, j->'common'->>'ch' AS ch, j->'common'->>'vc' AS vc, is_new,
         j->'page'->>'page_id' AS page_id, j->'page'->>'last_page_id' AS last_page_id,
         j->'page'->>'item' AS item, j->'page'->>'item_type' AS item_type,
         TRY_CAST(j->'page'->>'during_time' AS BIGINT) AS during_time, ts, day
  FROM repaired
  WHERE json_type(j->'page') = 'OBJECT' AND coalesce(json_type(j->'start'), 'NULL') <> 'OBJECT'
), seen AS (
  SELECT *, max(ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM pages
), flagged AS (
  SELECT *, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS w,
         coalesce(CAST(floor(ts / 5000) * 5000 + 5000 AS BIGINT) <= m - 5000, false) AS late
  FROM seen
), logins AS (
  SELECT *, row_number() OVER (PARTITION BY uid, day ORDER BY ts, msg_offset) = 1 AS daily_first
  FROM flagged WHERE uid IS NOT NULL AND (last_page_id IS NULL OR last_page_id = 'login')
), days AS (
  SELECT uid, day, lag(day) OVER (PARTITION BY uid ORDER BY day) AS prev_day
  FROM (SELECT DISTINCT uid, day FROM logins)
)
SELECT make_timestamp(w * 1000) AS stt, make_timestamp((w + 5000) * 1000) AS edt,
       DATE '1970-01-01' + CAST(floor((w + 28800000) / 86400000) AS INTEGER) AS cur_date,
       sum(CASE WHEN d.prev_day IS NOT NULL AND l.day - d.prev_day > 7 THEN 1 ELSE 0 END) AS back_ct,
       count(*) AS uu_ct
FROM logins l JOIN days d USING (uid, day)
WHERE l.daily_first AND NOT l.late GROUP BY w
), rw AS (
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
), regs AS (
  SELECT *, epoch_ms(try_strptime(data['create_time'], '%Y-%m-%d %H:%M:%S')) - 28800000 AS et FROM routed
  WHERE sink_table = 'dwd_user_register'
), valid_regs AS (SELECT * FROM regs WHERE et IS NOT NULL), timed AS (
  SELECT *, et AS ts_ms FROM valid_regs
), seen AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed
), flagged AS (
  SELECT *, CAST(floor(ts_ms / 5000) * 5000 AS BIGINT) AS w,
         coalesce(CAST(floor(ts_ms / 5000) * 5000 + 5000 AS BIGINT) <= m - 5000, false) AS late,
         DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER) AS day
  FROM seen
)
SELECT make_timestamp(w * 1000) AS stt, make_timestamp((w + 5000) * 1000) AS edt,
       DATE '1970-01-01' + CAST(floor((w + 28800000) / 86400000) AS INTEGER) AS cur_date, count(*) AS register_ct FROM flagged WHERE NOT late GROUP BY w
), cw AS (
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
  FROM parsed_ch WHERE m.type IS NOT NULL AND m.database = 'shop'
), carts AS (
  SELECT msg_offset, msg_partition, data['user_id'] AS user_id, ts,
         CASE WHEN op = 'insert' THEN TRY_CAST(data['sku_num'] AS BIGINT)
              WHEN op = 'update' AND map_contains(old, 'sku_num')
                   AND TRY_CAST(data['sku_num'] AS BIGINT) > TRY_CAST(old['sku_num'] AS BIGINT)
              THEN TRY_CAST(data['sku_num'] AS BIGINT) - TRY_CAST(old['sku_num'] AS BIGINT) END AS qty
  FROM ch WHERE tbl = 'cart_info'
), adds AS (SELECT * FROM carts WHERE qty > 0), timed AS (
  SELECT *, ts * 1000 AS ts_ms FROM adds
), seen AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed
), flagged AS (
  SELECT *, CAST(floor(ts_ms / 5000) * 5000 AS BIGINT) AS w,
         coalesce(CAST(floor(ts_ms / 5000) * 5000 + 5000 AS BIGINT) <= m - 5000, false) AS late,
         DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER) AS day
  FROM seen
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY ts_ms, msg_offset) = 1 AS daily_first
  FROM flagged WHERE user_id IS NOT NULL
)
SELECT make_timestamp(w * 1000) AS stt, make_timestamp((w + 5000) * 1000) AS edt,
       DATE '1970-01-01' + CAST(floor((w + 28800000) / 86400000) AS INTEGER) AS cur_date, count(*) AS cart_add_uu_ct FROM marked WHERE daily_first AND NOT late GROUP BY w
), ow AS (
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
), timed AS (
  SELECT *, ts * 1000 AS ts_ms FROM lines
), seen AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed
), flagged AS (
  SELECT *, CAST(floor(ts_ms / 5000) * 5000 AS BIGINT) AS w,
         coalesce(CAST(floor(ts_ms / 5000) * 5000 + 5000 AS BIGINT) <= m - 5000, false) AS late,
         DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER) AS day
  FROM seen
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY ts_ms, msg_offset) = 1 AS daily_first,
         day = min(day) OVER (PARTITION BY user_id) AS first_day
  FROM flagged WHERE user_id IS NOT NULL
)
SELECT make_timestamp(w * 1000) AS stt, make_timestamp((w + 5000) * 1000) AS edt,
       DATE '1970-01-01' + CAST(floor((w + 28800000) / 86400000) AS INTEGER) AS cur_date, count(*) AS order_unique_user_count, sum(CAST(first_day AS BIGINT)) AS order_new_user_count
FROM marked WHERE daily_first AND NOT late GROUP BY w
), pw AS (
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
), pays AS (
  SELECT msg_offset AS pay_offset, msg_partition AS pay_partition, data['order_id'] AS order_id,
         data['user_id'] AS pay_user, data['payment_type'] AS payment_type_code,
         data['callback_time'] AS payment_time, ts AS pay_ts
  FROM ch WHERE tbl = 'payment_info' AND op = 'update' AND data['payment_status'] = '1602'
            AND old['payment_status'] IS NOT NULL
), matched AS (
  SELECT l.*, p.*, dic.name AS payment_type_name,
         row_number() OVER (PARTITION BY l.id ORDER BY p.pay_offset) AS rn
  FROM lines l JOIN pays p ON p.order_id = l.order_id AND l.ts <= p.pay_ts + 900
  JOIN dic ON dic.code = p.payment_type_code
), paid AS (
  SELECT id, order_id, sku_id, pay_user AS user_id, province_id, activity_id, activity_rule_id, coupon_id,
         sku_name, order_price, sku_num, split_total_amount, split_activity_amount, split_coupon_amount,
         payment_type_code, payment_type_name, payment_time, pay_ts AS ts,
         pay_offset AS msg_offset, pay_partition AS msg_partition
  FROM matched WHERE rn = 1
), timed AS (
  SELECT *, ts * 1000 AS ts_ms FROM paid
), seen AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed
), flagged AS (
  SELECT *, CAST(floor(ts_ms / 5000) * 5000 AS BIGINT) AS w,
         coalesce(CAST(floor(ts_ms / 5000) * 5000 + 5000 AS BIGINT) <= m - 5000, false) AS late,
         DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER) AS day
  FROM seen
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY ts_ms, msg_offset) = 1 AS daily_first,
         day = min(day) OVER (PARTITION BY user_id) AS first_day
  FROM flagged WHERE user_id IS NOT NULL
)
SELECT make_timestamp(w * 1000) AS stt, make_timestamp((w + 5000) * 1000) AS edt,
       DATE '1970-01-01' + CAST(floor((w + 28800000) / 86400000) AS INTEGER) AS cur_date, count(*) AS payment_suc_unique_user_count, sum(CAST(first_day AS BIGINT)) AS payment_suc_new_user_count
FROM marked WHERE daily_first AND NOT late GROUP BY w
), parts AS (
  SELECT cur_date, uu_ct AS a, back_ct AS b, 0 AS c, 0 AS d, 0 AS e, 0 AS f, 0 AS g, 0 AS h FROM lw
  UNION ALL SELECT cur_date, 0, 0, register_ct, 0, 0, 0, 0, 0 FROM rw
  UNION ALL SELECT cur_date, 0, 0, 0, cart_add_uu_ct, 0, 0, 0, 0 FROM cw
  UNION ALL SELECT cur_date, 0, 0, 0, 0, order_unique_user_count, order_new_user_count, 0, 0 FROM ow
  UNION ALL SELECT cur_date, 0, 0, 0, 0, 0, 0, payment_suc_unique_user_count, payment_suc_new_user_count FROM pw
)
SELECT cur_date, CAST(sum(a) AS BIGINT) AS login_users, CAST(sum(b) AS BIGINT) AS back_users,
       CAST(sum(c) AS BIGINT) AS registrations, CAST(sum(d) AS BIGINT) AS cart_add_users,
       CAST(sum(e) AS BIGINT) AS order_users, CAST(sum(f) AS BIGINT) AS new_order_users,
       CAST(sum(g) AS BIGINT) AS payment_users, CAST(sum(h) AS BIGINT) AS new_payment_users
FROM parts GROUP BY cur_date
