-- Event-time disorder per topic partition, with a 150-minute bound.
WITH r AS (SELECT 'input-a' AS topic, * FROM (SELECT DISTINCT * FROM input_a)
  UNION ALL SELECT 'input-b', * FROM (SELECT DISTINCT * FROM input_b)
  UNION ALL SELECT 'input-c', * FROM (SELECT DISTINCT * FROM input_c)
  UNION ALL SELECT 'input-d', * FROM (SELECT DISTINCT * FROM input_d)
  UNION ALL SELECT 'input-e', * FROM (SELECT DISTINCT * FROM input_e)),
     l AS (SELECT topic, partition,
                  greatest(coalesce(max(epoch_us(ts) // 1000) OVER (PARTITION BY topic, partition ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts) // 1000, 0), 0) AS lateness
           FROM r)
SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE lateness > 9000000) AS late,
       max(lateness) AS max_lateness_ms
FROM l GROUP BY topic, partition
