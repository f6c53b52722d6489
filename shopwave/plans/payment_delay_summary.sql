-- Delay from order to first successful payment, per order day and payment type.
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
), orders_in AS (
  SELECT data['id'] AS order_id, arg_max(ts, msg_offset) AS order_ts FROM ch
  WHERE tbl = 'order_info' AND op = 'insert' GROUP BY data['id']
), pays AS (
  SELECT data['order_id'] AS order_id, arg_min(ts, msg_offset) AS pay_ts,
         arg_min(data['payment_type'], msg_offset) AS payment_type FROM ch
  WHERE tbl = 'payment_info' AND op = 'update' AND data['payment_status'] = '1602' AND old['payment_status'] IS NOT NULL
  GROUP BY data['order_id']
), d AS (
  SELECT DATE '1970-01-01' + CAST(floor((order_ts * 1000 + 28800000) / 86400000) AS INTEGER) AS cur_date,
         payment_type, pay_ts - order_ts AS delay
  FROM orders_in JOIN pays USING (order_id)
)
SELECT cur_date, payment_type, count(*) AS paid_orders, avg(delay) AS avg_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 900) AS over_15_min
FROM d GROUP BY ALL
