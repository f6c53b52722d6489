-- The five-second traffic windows summed per day and group.
WITH tw AS (
WITH first AS (
  SELECT value, min(msg_offset) AS msg_offset, arg_min(msg_partition, msg_offset) AS msg_partition
  FROM app_log WHERE value IS NOT NULL GROUP BY value
), obj AS (
  SELECT msg_offset, msg_partition, CAST(value AS JSON) AS j FROM first
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), rec AS (
  SELECT msg_offset, msg_partition, j,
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
  SELECT msg_offset, msg_partition, mid, j->'common'->>'sid' AS sid, j->'common'->>'uid' AS uid,
         j->'common'->>'ar' AS ar, j->'common'->>'ch' AS ch, j->'common'->>'vc' AS vc, is_new,
         j->'page'->>'page_id' AS page_id, j->'page'->>'last_page_id' AS last_page_id,
         j->'page'->>'item' AS item, j->'page'->>'item_type' AS item_type,
         TRY_CAST(j->'page'->>'during_time' AS BIGINT) AS during_time, ts, day
  FROM repaired
  WHERE json_type(j->'page') = 'OBJECT' AND coalesce(json_type(j->'start'), 'NULL') <> 'OBJECT'
), seen AS (
  SELECT *, max(ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM pages
), flagged AS (
  SELECT *, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS w,
         coalesce(CAST(floor(ts / 5000) * 5000 + 5000 AS BIGINT) <= m - 5000, false) AS late
  FROM seen
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY ts, msg_offset) = 1 AS visit,
         CASE WHEN sid IS NULL THEN false
              ELSE row_number() OVER (PARTITION BY sid ORDER BY ts, msg_offset) = 1 END AS sess
  FROM flagged
)
SELECT make_timestamp(w * 1000) AS stt, make_timestamp((w + 5000) * 1000) AS edt,
       DATE '1970-01-01' + CAST(floor((w + 28800000) / 86400000) AS INTEGER) AS cur_date, vc, ch, ar, is_new,
       sum(CAST(visit AS BIGINT)) AS uv_ct, sum(CAST(sess AS BIGINT)) AS sv_ct, count(*) AS pv_ct,
       sum(coalesce(during_time, 0)) AS dur_sum
FROM marked WHERE NOT late GROUP BY w, vc, ch, ar, is_new
)
SELECT cur_date, vc, ch, ar, is_new, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(sv_ct) AS BIGINT) AS sv_ct,
       CAST(sum(pv_ct) AS BIGINT) AS pv_ct, CAST(sum(dur_sum) AS BIGINT) AS dur_sum
FROM tw GROUP BY ALL
