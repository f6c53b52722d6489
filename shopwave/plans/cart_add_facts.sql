-- Cart inserts and quantity increases, with the quantity added.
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
), q AS (
  SELECT *, CASE WHEN op = 'insert' THEN TRY_CAST(data['sku_num'] AS BIGINT)
                 WHEN op = 'update' AND map_contains(old, 'sku_num')
                      AND TRY_CAST(data['sku_num'] AS BIGINT) > TRY_CAST(old['sku_num'] AS BIGINT)
                 THEN TRY_CAST(data['sku_num'] AS BIGINT) - TRY_CAST(old['sku_num'] AS BIGINT) END AS qty
  FROM ch WHERE tbl = 'cart_info'
)
SELECT data['id'] AS id, data['user_id'] AS user_id, data['sku_id'] AS sku_id,
       TRY_CAST(data['cart_price'] AS DECIMAL(16, 2)) AS cart_price, qty AS sku_num,
       data['sku_name'] AS sku_name, data['is_checked'] AS is_checked, data['create_time'] AS create_time,
       data['operate_time'] AS operate_time, data['is_ordered'] AS is_ordered, data['order_time'] AS order_time,
       data['source_type'] AS source_type, data['source_id'] AS source_id, ts
FROM q WHERE qty > 0
