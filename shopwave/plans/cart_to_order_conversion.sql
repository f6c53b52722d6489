-- Per sku and day: cart users, quantity added, ordering users and users doing both.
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
), cart_adds AS (
  SELECT data['user_id'] AS user_id, data['sku_id'] AS sku_id, ts,
         CASE WHEN op = 'insert' THEN TRY_CAST(data['sku_num'] AS BIGINT)
              WHEN op = 'update' AND map_contains(old, 'sku_num')
                   AND TRY_CAST(data['sku_num'] AS BIGINT) > TRY_CAST(old['sku_num'] AS BIGINT)
              THEN TRY_CAST(data['sku_num'] AS BIGINT) - TRY_CAST(old['sku_num'] AS BIGINT) END AS qty
  FROM ch WHERE tbl = 'cart_info'
), c AS (SELECT DATE '1970-01-01' + CAST(floor((ts * 1000 + 28800000) / 86400000) AS INTEGER) AS cur_date, sku_id, user_id, qty FROM cart_adds WHERE qty > 0
), o AS (SELECT DISTINCT DATE '1970-01-01' + CAST(floor((ts * 1000 + 28800000) / 86400000) AS INTEGER) AS cur_date, sku_id, user_id FROM lines
), keys AS (SELECT cur_date, sku_id FROM c UNION SELECT cur_date, sku_id FROM o)
SELECT k.cur_date, k.sku_id,
       (SELECT count(DISTINCT user_id) FROM c WHERE c.cur_date = k.cur_date AND c.sku_id IS NOT DISTINCT FROM k.sku_id) AS cart_users,
       (SELECT coalesce(sum(qty), 0) FROM c WHERE c.cur_date = k.cur_date AND c.sku_id IS NOT DISTINCT FROM k.sku_id) AS cart_num,
       (SELECT count(DISTINCT user_id) FROM o WHERE o.cur_date = k.cur_date AND o.sku_id IS NOT DISTINCT FROM k.sku_id) AS order_users,
       (SELECT count(DISTINCT c.user_id) FROM c JOIN o ON o.cur_date = c.cur_date AND o.sku_id = c.sku_id AND o.user_id = c.user_id
         WHERE c.cur_date = k.cur_date AND c.sku_id IS NOT DISTINCT FROM k.sku_id) AS converted_users
FROM keys k
