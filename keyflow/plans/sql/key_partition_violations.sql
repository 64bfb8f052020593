-- Keys found under more than one partition number across the five topics.
WITH r AS (SELECT 'input-a' AS topic, * FROM input_a
  UNION ALL SELECT 'input-b', * FROM input_b
  UNION ALL SELECT 'input-c', * FROM input_c
  UNION ALL SELECT 'input-d', * FROM input_d
  UNION ALL SELECT 'input-e', * FROM input_e)
SELECT key, count(DISTINCT partition) AS partitions, count(DISTINCT topic) AS topics
FROM r WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT partition) >= 2
