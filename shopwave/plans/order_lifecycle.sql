-- One row per created order with payment, cancellation, refunds and final status.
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
), cancels AS (
  SELECT data['id'] AS order_id, arg_min(data['operate_time'], msg_offset) AS cancel_time,
         arg_min(ts, msg_offset) AS cts
  FROM ch WHERE tbl = 'order_info' AND op = 'update'
            AND data['order_status'] = '1003' AND old['order_status'] = '1001'
  GROUP BY data['id']
), orders_in AS (
  SELECT data['id'] AS order_id, arg_max(data, msg_offset) AS o FROM ch
  WHERE tbl = 'order_info' AND op = 'insert' GROUP BY data['id']
), line_counts AS (SELECT order_id, count(*) AS line_count FROM lines GROUP BY order_id
), paid AS (
  SELECT data['order_id'] AS order_id, arg_min(data['callback_time'], msg_offset) AS paid_time FROM ch
  WHERE tbl = 'payment_info' AND op = 'update' AND data['payment_status'] = '1602' AND old['payment_status'] IS NOT NULL
  GROUP BY data['order_id']
), requests AS (
  SELECT data['order_id'] AS order_id, count(*) AS refund_requests FROM ch
  WHERE tbl = 'order_refund_info' AND op = 'insert' GROUP BY data['order_id']
), refunded AS (
  SELECT data['order_id'] AS order_id, sum(TRY_CAST(data['total_amount'] AS DECIMAL(16, 2))) AS refunded_amount FROM ch
  WHERE tbl = 'refund_payment' AND op = 'update' AND data['refund_status'] = '1602' AND old['refund_status'] IS NOT NULL
  GROUP BY data['order_id']
), last_status AS (
  SELECT data['id'] AS order_id, arg_max(data['order_status'], msg_offset) AS status FROM ch
  WHERE tbl = 'order_info' AND op = 'update' AND map_contains(old, 'order_status') GROUP BY data['id']
)
SELECT orders_in.order_id, o['user_id'] AS user_id, o['province_id'] AS province_id, o['create_time'] AS create_time,
       TRY_CAST(o['total_amount'] AS DECIMAL(16, 2)) AS total_amount, coalesce(line_count, 0) AS line_count,
       paid_time, cancel_time, coalesce(refund_requests, 0) AS refund_requests,
       CAST(coalesce(refunded_amount, 0) AS DECIMAL(16, 2)) AS refunded_amount,
       coalesce(last_status.status, o['order_status']) AS final_status
FROM orders_in LEFT JOIN line_counts USING (order_id) LEFT JOIN paid USING (order_id)
LEFT JOIN cancels USING (order_id) LEFT JOIN requests USING (order_id) LEFT JOIN refunded USING (order_id)
LEFT JOIN last_status USING (order_id)
