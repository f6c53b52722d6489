-- Current row of every shop table; the last change of a key wins whole.
WITH first_snap AS (
  SELECT value, min(msg_offset) AS msg_offset FROM shop_snapshot WHERE value IS NOT NULL GROUP BY value
), parsed_snap AS (
  SELECT msg_offset,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
           '{"database":"VARCHAR","table":"VARCHAR","type":"VARCHAR","ts":"VARCHAR","data":"MAP(VARCHAR, VARCHAR)","old":"MAP(VARCHAR, VARCHAR)"}') END END AS m
  FROM first_snap
), snap AS (
  SELECT msg_offset, m.database AS db, m."table" AS tbl, m.type AS op, TRY_CAST(m.ts AS BIGINT) AS ts,
         m.data AS data, m.old AS old
  FROM parsed_snap WHERE m.type IS NOT NULL
), first_bin AS (
  SELECT value, min(msg_offset) AS msg_offset FROM shop_binlog WHERE value IS NOT NULL GROUP BY value
), parsed_bin AS (
  SELECT msg_offset,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_transform(translate(regexp_replace(regexp_replace(value,
      '("[^"\\]*(?:\\.[^"\\]*)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
      '\1' || chr(1) || '\2' || chr(2), 'g'), chr(1) || chr(2), '', 'g'), chr(1) || chr(2), '""'),
           '{"database":"VARCHAR","table":"VARCHAR","type":"VARCHAR","ts":"VARCHAR","data":"MAP(VARCHAR, VARCHAR)","old":"MAP(VARCHAR, VARCHAR)"}') END END AS m
  FROM first_bin
), bin AS (
  SELECT msg_offset, m.database AS db, m."table" AS tbl, m.type AS op, TRY_CAST(m.ts AS BIGINT) AS ts,
         m.data AS data, m.old AS old
  FROM parsed_bin WHERE m.type IS NOT NULL
), all_changes AS (
  SELECT 0 AS src, * FROM snap UNION ALL SELECT 1 AS src, * FROM bin
), keyed AS (
  SELECT *, CASE WHEN tbl = 'base_dic' THEN data['dic_code'] ELSE data['id'] END AS row_key
  FROM all_changes WHERE db = 'shop' AND op IN ('bootstrap-insert', 'insert', 'update', 'delete')
), last AS (
  SELECT tbl, row_key, arg_max(op, (ts, src, msg_offset)) AS op, arg_max(data, (ts, src, msg_offset)) AS data,
         arg_max(ts, (ts, src, msg_offset)) AS last_ts
  FROM keyed WHERE row_key IS NOT NULL GROUP BY tbl, row_key
)
SELECT tbl, row_key, data, last_ts FROM last WHERE op <> 'delete'
