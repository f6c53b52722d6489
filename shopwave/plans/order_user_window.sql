-- Daily-first ordering users and first-time buyers per 5 s window.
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
