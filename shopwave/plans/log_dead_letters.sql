-- App log deliveries whose non-null value is not a JSON object, repeats included.
SELECT msg_offset, msg_partition, broker_time, value
FROM app_log
WHERE value IS NOT NULL
  AND NOT (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
