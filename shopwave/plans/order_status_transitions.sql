-- Every order_info update that reports order_status in its old values.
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
)
SELECT msg_offset, data['id'] AS order_id, old['order_status'] AS from_status,
       data['order_status'] AS to_status, data['operate_time'] AS change_time, ts
FROM ch
WHERE tbl = 'order_info' AND op = 'update' AND map_contains(old, 'order_status')
