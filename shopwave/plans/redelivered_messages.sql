-- Values delivered more than once per raw topic.
SELECT 'app_log' AS source, min(msg_offset) AS first_offset, count(*) AS copies,
       min(broker_time) AS first_time, max(broker_time) AS last_time
FROM app_log WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
UNION ALL
SELECT 'shop_binlog' AS source, min(msg_offset) AS first_offset, count(*) AS copies,
       min(broker_time) AS first_time, max(broker_time) AS last_time
FROM shop_binlog WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
UNION ALL
SELECT 'outlet_cdc' AS source, min(msg_offset) AS first_offset, count(*) AS copies,
       min(broker_time) AS first_time, max(broker_time) AS last_time
FROM outlet_cdc WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
UNION ALL
SELECT 'shop_snapshot' AS source, min(msg_offset) AS first_offset, count(*) AS copies,
       min(broker_time) AS first_time, max(broker_time) AS last_time
FROM shop_snapshot WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
UNION ALL
SELECT 'config_changes' AS source, min(msg_offset) AS first_offset, count(*) AS copies,
       min(broker_time) AS first_time, max(broker_time) AS last_time
FROM config_changes WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
