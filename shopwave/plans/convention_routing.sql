-- Listed shop tables routed to per-table topics; updates to the _u topic, deletes dropped.
WITH first AS (
  SELECT value, min(msg_offset) AS msg_offset FROM shop_binlog WHERE value IS NOT NULL GROUP BY value
), p AS (
  SELECT msg_offset, value, CAST(value AS JSON) AS j FROM first
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
)
SELECT msg_offset,
       CASE WHEN j->>'type' = 'update' THEN 'topic_' || (j->>'table') || '_u' ELSE 'topic_' || (j->>'table') END AS topic,
       value
FROM p
WHERE j->>'database' = 'shop'
  AND j->>'table' IN ('order_info', 'order_detail', 'cart_info', 'comment_info', 'payment_info')
  AND j->>'type' IN ('insert', 'update', 'bootstrap-insert')
