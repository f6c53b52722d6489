-- Lines of orders whose status went from 1001 to 1003, with the cancellation time.
WITH first_ch AS (
  SELECT value, min(msg_offset) AS msg_offset, arg_min(msg_partition, msg_offset) AS msg_partition
  FROM shop_binlog WHERE value IS NOT NULL GROUP BY value
), parsed_ch AS (
  SELECT msg_offset, msg_partition,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
           '{"database":"VARCHAR","table":"VARCHAR","type":"VARCHAR","ts":"VARCHAR","data":"MAP(VARCHAR, VARCHAR)","old":"MAP(VARCHAR, VARCHAR)"}') END END AS m
  FROM first_ch
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), ch AS (
  SELECT msg_offset, msg_partition, m.database AS db, m."table" AS tbl, m.type AS op,
         TRY_CAST(m.ts AS BIGINT) AS ts, m.data AS data, m.old AS old
  FROM parsed_ch WHERE m.database = 'shop'
), detail AS (
  SELECT data['id'] AS id, arg_max(data, msg_offset) AS d, arg_max(ts, msg_offset) AS ts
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
         TRY_CAST(d['split_coupon_amount'] AS DECIMAL(16, 2)) AS split_coupon_amount, ts
  FROM detail JOIN orders ON d['order_id'] = orders.order_id
  LEFT JOIN act ON act.id = detail.id LEFT JOIN cou ON cou.id = detail.id
), cancels AS (
  SELECT data['id'] AS order_id, arg_min(data['operate_time'], msg_offset) AS cancel_time,
         arg_min(ts, msg_offset) AS cts
  FROM ch WHERE tbl = 'order_info' AND op = 'update'
            AND data['order_status'] = '1003' AND old['order_status'] = '1001'
  GROUP BY data['id']
)
SELECT l.id, l.order_id, l.user_id, l.sku_id, l.sku_name, l.province_id, l.activity_id, l.activity_rule_id,
       l.coupon_id, substr(c.cancel_time, 1, 10) AS date_id, c.cancel_time, l.sku_num,
       CAST(l.order_price * l.sku_num AS DECIMAL(16, 2)) AS split_original_amount,
       l.split_activity_amount, l.split_coupon_amount, l.split_total_amount, c.cts AS ts
FROM lines l JOIN cancels c USING (order_id)
