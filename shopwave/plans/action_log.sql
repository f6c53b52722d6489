-- One row per action element of page records; ts is the page's.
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
), pages AS (
  SELECT * FROM repaired WHERE json_type(j->'page') = 'OBJECT' AND coalesce(json_type(j->'start'), 'NULL') <> 'OBJECT' AND json_type(j->'actions') = 'ARRAY'
), elems AS (
  SELECT pages.*, g.i AS pos, j->'actions'->(g.i) AS e
  FROM pages, LATERAL (SELECT unnest(range(CAST(json_array_length(j->'actions') AS BIGINT))) AS i) g
)
SELECT msg_offset, CAST(pos AS INTEGER) AS pos, mid, j->'common'->>'sid' AS sid, j->'common'->>'uid' AS uid,
       j->'page'->>'page_id' AS page_id, e->>'action_id' AS action_id, e->>'item' AS item,
       e->>'item_type' AS item_type, ts, TRY_CAST(e->>'ts' AS BIGINT) AS action_ts
FROM elems
