-- Outlet cart inserts and quantity increases from its Debezium-style feed.
WITH first_o AS (
  SELECT value, min(msg_offset) AS msg_offset FROM outlet_cdc WHERE value IS NOT NULL GROUP BY value
), parsed_o AS (
  SELECT msg_offset, value,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
           '{"before":"MAP(VARCHAR, VARCHAR)","after":"MAP(VARCHAR, VARCHAR)","source":"MAP(VARCHAR, VARCHAR)","op":"VARCHAR","ts_ms":"VARCHAR"}') END END AS m
  FROM first_o
), o AS (
  SELECT msg_offset, m.source['table'] AS tbl, m.op AS op, TRY_CAST(m.ts_ms AS BIGINT) AS ts_ms,
         m.before AS b, m.after AS a
  FROM parsed_o WHERE m.op IS NOT NULL
), q AS (
  SELECT *, CASE WHEN op = 'c' THEN TRY_CAST(a['sku_num'] AS BIGINT)
                 WHEN op = 'u' AND TRY_CAST(a['sku_num'] AS BIGINT) > TRY_CAST(b['sku_num'] AS BIGINT)
                 THEN TRY_CAST(a['sku_num'] AS BIGINT) - TRY_CAST(b['sku_num'] AS BIGINT) END AS qty
  FROM o WHERE tbl = 'cart_info'
)
SELECT a['id'] AS id, a['user_id'] AS user_id, a['sku_id'] AS sku_id,
       CAST((CASE WHEN length(hex(from_base64(a['cart_price']))) = 0 THEN NULL
       ELSE CAST(('0x' || hex(from_base64(a['cart_price']))) AS HUGEINT)
          - CASE WHEN ('0x' || left(hex(from_base64(a['cart_price'])), 1))::INTEGER >= 8
                 THEN CAST(pow(2, 4 * length(hex(from_base64(a['cart_price'])))) AS HUGEINT) ELSE 0 END END) / 100.0
       AS DECIMAL(16, 2)) AS cart_price, qty AS sku_num,
       a['sku_name'] AS sku_name, a['img_url'] AS img_url,
       strftime(make_timestamp(TRY_CAST(a['create_time'] AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') AS create_time,
       strftime(make_timestamp(TRY_CAST(a['operate_time'] AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') AS operate_time,
       CAST(floor(ts_ms / 1000) AS BIGINT) AS ts
FROM q WHERE qty > 0
