-- Users adding to a cart for the first time in the day, per 5 s window.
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
