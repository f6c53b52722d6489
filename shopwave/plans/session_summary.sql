-- One row per session from its page and start records.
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
), rows AS (
  SELECT j->'common'->>'sid' AS sid, mid, j->'common'->>'uid' AS uid, ts, msg_offset,
         coalesce(json_type(j->'start') = 'OBJECT', false) AS is_start,
         coalesce(json_type(j->'start'), 'NULL') <> 'OBJECT' AND coalesce(json_type(j->'page') = 'OBJECT', false) AS is_page,
         j->'page'->>'page_id' AS page_id, TRY_CAST(j->'page'->>'during_time' AS BIGINT) AS during_time
  FROM repaired
  WHERE (j->'common'->>'sid') IS NOT NULL
    AND (json_type(j->'start') = 'OBJECT' OR json_type(j->'page') = 'OBJECT')
)
SELECT sid, arg_min(mid, (ts, msg_offset)) AS mid,
       arg_min(uid, (ts, msg_offset)) FILTER (WHERE uid IS NOT NULL) AS uid,
       min(ts) AS start_ts, max(ts) AS end_ts, bool_or(is_start) AS has_start,
       arg_min(page_id, (ts, msg_offset)) FILTER (WHERE is_page) AS entry_page,
       count(*) FILTER (WHERE is_page) AS page_views,
       coalesce(sum(coalesce(during_time, 0)) FILTER (WHERE is_page), 0) AS dur_sum,
       count(*) FILTER (WHERE is_page) = 1 AS bounce
FROM rows GROUP BY sid
