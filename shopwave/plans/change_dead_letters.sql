-- Change-topic deliveries whose non-null value is not a JSON object.
SELECT 'shop_snapshot' AS source, msg_offset, broker_time, value FROM shop_snapshot
WHERE value IS NOT NULL AND NOT (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
UNION ALL
SELECT 'shop_binlog' AS source, msg_offset, broker_time, value FROM shop_binlog
WHERE value IS NOT NULL AND NOT (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
UNION ALL
SELECT 'outlet_cdc' AS source, msg_offset, broker_time, value FROM outlet_cdc
WHERE value IS NOT NULL AND NOT (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
UNION ALL
SELECT 'config_changes' AS source, msg_offset, broker_time, value FROM config_changes
WHERE value IS NOT NULL AND NOT (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
