-- Distinct outlet change messages carrying op and source, value unchanged.
WITH first AS (
  SELECT value, min(msg_offset) AS msg_offset FROM outlet_cdc WHERE value IS NOT NULL GROUP BY value
), p AS (
  SELECT msg_offset, value, CAST(value AS JSON) AS j FROM first
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
)
SELECT msg_offset, j->'source'->>'table' AS tbl, j->>'op' AS op, value FROM p
WHERE (j->>'op') IS NOT NULL AND json_type(j->'source') = 'OBJECT'
