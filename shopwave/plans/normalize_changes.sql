-- All change topics as one canonical change table.
SELECT 'shop_snapshot' AS source, msg_offset, m.database AS db, m."table" AS tbl,
         CASE WHEN m.type = 'bootstrap-insert' THEN 'snapshot' ELSE m.type END AS op,
         make_timestamp(TRY_CAST(m.ts AS BIGINT) * 1000000) AS et, m.data AS data,
         CASE WHEN m.type = 'update' THEN m.old END AS old
  FROM (SELECT msg_offset, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
           '{"database":"VARCHAR","table":"VARCHAR","type":"VARCHAR","ts":"VARCHAR","data":"MAP(VARCHAR, VARCHAR)","old":"MAP(VARCHAR, VARCHAR)"}') END END AS m
        FROM (SELECT value, min(msg_offset) AS msg_offset FROM shop_snapshot WHERE value IS NOT NULL GROUP BY value))
  WHERE m.type IS NOT NULL
UNION ALL
SELECT 'shop_binlog' AS source, msg_offset, m.database AS db, m."table" AS tbl,
         CASE WHEN m.type = 'bootstrap-insert' THEN 'snapshot' ELSE m.type END AS op,
         make_timestamp(TRY_CAST(m.ts AS BIGINT) * 1000000) AS et, m.data AS data,
         CASE WHEN m.type = 'update' THEN m.old END AS old
  FROM (SELECT msg_offset, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
           '{"database":"VARCHAR","table":"VARCHAR","type":"VARCHAR","ts":"VARCHAR","data":"MAP(VARCHAR, VARCHAR)","old":"MAP(VARCHAR, VARCHAR)"}') END END AS m
        FROM (SELECT value, min(msg_offset) AS msg_offset FROM shop_binlog WHERE value IS NOT NULL GROUP BY value))
  WHERE m.type IS NOT NULL
UNION ALL
SELECT 'outlet_cdc' AS source, msg_offset, db, tbl,
         CASE op WHEN 'r' THEN 'snapshot' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE op END AS op,
         make_timestamp(ts_ms * 1000) AS et,
         CASE WHEN op = 'd' THEN b ELSE a END AS data,
         CASE WHEN op = 'u' THEN map_from_entries(list_filter(map_entries(b), lambda e: e.value IS DISTINCT FROM a[e.key])) END AS old
  FROM (SELECT msg_offset, m.source['db'] AS db, m.source['table'] AS tbl, m.op AS op,
               TRY_CAST(m.ts_ms AS BIGINT) AS ts_ms, map_from_entries(list_transform(map_entries(m.before), lambda e: {'key': e.key, 'value': CASE WHEN ((m.source['table'] = 'cart_info' AND e.key = 'cart_price') OR (m.source['table'] = 'sku_info' AND e.key = 'price')) AND e.value IS NOT NULL THEN CAST(CAST((CASE WHEN length(hex(from_base64(e.value))) = 0 THEN NULL
       ELSE CAST(('0x' || hex(from_base64(e.value))) AS HUGEINT)
          - CASE WHEN ('0x' || left(hex(from_base64(e.value)), 1))::INTEGER >= 8
                 THEN CAST(pow(2, 4 * length(hex(from_base64(e.value)))) AS HUGEINT) ELSE 0 END END) / 100.0
       AS DECIMAL(38, 2)) AS VARCHAR) ELSE e.value END})) AS b,
               map_from_entries(list_transform(map_entries(m.after), lambda e: {'key': e.key, 'value': CASE WHEN ((m.source['table'] = 'cart_info' AND e.key = 'cart_price') OR (m.source['table'] = 'sku_info' AND e.key = 'price')) AND e.value IS NOT NULL THEN CAST(CAST((CASE WHEN length(hex(from_base64(e.value))) = 0 THEN NULL
       ELSE CAST(('0x' || hex(from_base64(e.value))) AS HUGEINT)
          - CASE WHEN ('0x' || left(hex(from_base64(e.value)), 1))::INTEGER >= 8
                 THEN CAST(pow(2, 4 * length(hex(from_base64(e.value)))) AS HUGEINT) ELSE 0 END END) / 100.0
       AS DECIMAL(38, 2)) AS VARCHAR) ELSE e.value END})) AS a
        FROM (SELECT msg_offset, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
                 '{"before":"MAP(VARCHAR, VARCHAR)","after":"MAP(VARCHAR, VARCHAR)","source":"MAP(VARCHAR, VARCHAR)","op":"VARCHAR","ts_ms":"VARCHAR"}') END END AS m
              FROM (SELECT value, min(msg_offset) AS msg_offset FROM outlet_cdc WHERE value IS NOT NULL GROUP BY value))
        WHERE m.op IS NOT NULL)
UNION ALL
SELECT 'config_changes' AS source, msg_offset, db, tbl,
         CASE op WHEN 'r' THEN 'snapshot' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE op END AS op,
         make_timestamp(ts_ms * 1000) AS et,
         CASE WHEN op = 'd' THEN b ELSE a END AS data,
         CASE WHEN op = 'u' THEN map_from_entries(list_filter(map_entries(b), lambda e: e.value IS DISTINCT FROM a[e.key])) END AS old
  FROM (SELECT msg_offset, m.source['db'] AS db, m.source['table'] AS tbl, m.op AS op,
               TRY_CAST(m.ts_ms AS BIGINT) AS ts_ms, map_from_entries(list_transform(map_entries(m.before), lambda e: {'key': e.key, 'value': CASE WHEN ((m.source['table'] = 'cart_info' AND e.key = 'cart_price') OR (m.source['table'] = 'sku_info' AND e.key = 'price')) AND e.value IS NOT NULL THEN CAST(CAST((CASE WHEN length(hex(from_base64(e.value))) = 0 THEN NULL
       ELSE CAST(('0x' || hex(from_base64(e.value))) AS HUGEINT)
          - CASE WHEN ('0x' || left(hex(from_base64(e.value)), 1))::INTEGER >= 8
                 THEN CAST(pow(2, 4 * length(hex(from_base64(e.value)))) AS HUGEINT) ELSE 0 END END) / 100.0
       AS DECIMAL(38, 2)) AS VARCHAR) ELSE e.value END})) AS b,
               map_from_entries(list_transform(map_entries(m.after), lambda e: {'key': e.key, 'value': CASE WHEN ((m.source['table'] = 'cart_info' AND e.key = 'cart_price') OR (m.source['table'] = 'sku_info' AND e.key = 'price')) AND e.value IS NOT NULL THEN CAST(CAST((CASE WHEN length(hex(from_base64(e.value))) = 0 THEN NULL
       ELSE CAST(('0x' || hex(from_base64(e.value))) AS HUGEINT)
          - CASE WHEN ('0x' || left(hex(from_base64(e.value)), 1))::INTEGER >= 8
                 THEN CAST(pow(2, 4 * length(hex(from_base64(e.value)))) AS HUGEINT) ELSE 0 END END) / 100.0
       AS DECIMAL(38, 2)) AS VARCHAR) ELSE e.value END})) AS a
        FROM (SELECT msg_offset, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
                 '{"before":"MAP(VARCHAR, VARCHAR)","after":"MAP(VARCHAR, VARCHAR)","source":"MAP(VARCHAR, VARCHAR)","op":"VARCHAR","ts_ms":"VARCHAR"}') END END AS m
              FROM (SELECT value, min(msg_offset) AS msg_offset FROM config_changes WHERE value IS NOT NULL GROUP BY value))
        WHERE m.op IS NOT NULL)
