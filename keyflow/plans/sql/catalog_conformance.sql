-- Exported input topics against the topic catalog.
WITH r AS (
  SELECT 'input-a' AS topic, partition, value FROM input_a
  UNION ALL SELECT 'input-b', partition, value FROM input_b
  UNION ALL SELECT 'input-c', partition, value FROM input_c
  UNION ALL SELECT 'input-d', partition, value FROM input_d
  UNION ALL SELECT 'input-e', partition, value FROM input_e)
SELECT r.topic, any_value(c.role) AS role, any_value(c.cleanup_policy) AS cleanup_policy,
       any_value(c.partitions) AS partitions_declared, count(DISTINCT r.partition) AS partitions_seen,
       count(*) FILTER (WHERE r.partition < 0 OR r.partition >= c.partitions) AS rows_outside,
       count(*) AS "rows", count(*) FILTER (WHERE r.value IS NULL) AS null_values
FROM r LEFT JOIN topic_catalog c ON r.topic = c.topic
GROUP BY r.topic
