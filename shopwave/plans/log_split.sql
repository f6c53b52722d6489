-- All record kinds of valid app log records with the repaired flag.
WITH first AS (
  SELECT value, min(msg_offset) AS msg_offset FROM app_log WHERE value IS NOT NULL GROUP BY value
), obj AS (
  SELECT msg_offset, CAST(value AS JSON) AS j FROM first
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), rec AS (
  SELECT msg_offset, j,
         CASE WHEN json_type(j->'ts') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'ts' AS BIGINT) END AS ts,
         j->'common'->>'mid' AS mid
  FROM obj WHERE json_type(j->'common') = 'OBJECT'
), valid AS (
  SELECT *, j->'common'->>'is_new' AS is_new_raw,
         DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS day
  FROM rec WHERE ts IS NOT NULL AND mid IS NOT NULL AND length(mid) > 0
), newday AS (
  SELECT mid, min(day) AS new_day FROM valid WHERE is_new_raw = '1' GROUP BY mid
), repaired AS (
  SELECT v.*, CASE WHEN v.is_new_raw = '1' AND v.day = n.new_day THEN '1'
                   WHEN v.is_new_raw = '1' THEN '0' ELSE v.is_new_raw END AS is_new
  FROM valid v LEFT JOIN newday n USING (mid)
), base AS (
  SELECT msg_offset, mid, j->'common'->>'sid' AS sid, j->'common'->>'uid' AS uid,
         CASE WHEN json_type(j->'page') = 'OBJECT' THEN j->'page'->>'page_id' END AS page_id, is_new, ts, j
  FROM repaired
), kinds AS (
  SELECT 'err' AS kind, msg_offset, -1 AS pos, mid, sid, uid, page_id, is_new, ts FROM base
  WHERE json_type(j->'err') = 'OBJECT'
  UNION ALL
  SELECT 'start', msg_offset, -1, mid, sid, uid, page_id, is_new, ts FROM base WHERE json_type(j->'start') = 'OBJECT'
  UNION ALL
  SELECT 'page', msg_offset, -1, mid, sid, uid, page_id, is_new, ts FROM base WHERE json_type(j->'page') = 'OBJECT' AND coalesce(json_type(j->'start'), 'NULL') <> 'OBJECT'
  UNION ALL
  SELECT 'display', msg_offset, CAST(unnest(range(CAST(json_array_length(j->'displays') AS BIGINT))) AS INTEGER), mid, sid, uid,
         page_id, is_new, ts
  FROM base WHERE json_type(j->'page') = 'OBJECT' AND coalesce(json_type(j->'start'), 'NULL') <> 'OBJECT' AND json_type(j->'displays') = 'ARRAY'
  UNION ALL
  SELECT 'action', msg_offset, CAST(unnest(range(CAST(json_array_length(j->'actions') AS BIGINT))) AS INTEGER), mid, sid, uid,
         page_id, is_new, ts
  FROM base WHERE json_type(j->'page') = 'OBJECT' AND coalesce(json_type(j->'start'), 'NULL') <> 'OBJECT' AND json_type(j->'actions') = 'ARRAY'
)
SELECT kind, msg_offset, CAST(pos AS INTEGER) AS pos, mid, sid, uid, page_id, is_new, ts FROM kinds
