-- Rows, distinct records, offset and time range per topic partition.
WITH r AS (SELECT 'input-a' AS topic, * FROM input_a
  UNION ALL SELECT 'input-b', * FROM input_b
  UNION ALL SELECT 'input-c', * FROM input_c
  UNION ALL SELECT 'input-d', * FROM input_d
  UNION ALL SELECT 'input-e', * FROM input_e)
SELECT topic, partition, count(*) AS "rows", count(DISTINCT "offset") AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(epoch_us(ts) // 1000) AS min_ts_ms, max(epoch_us(ts) // 1000) AS max_ts_ms
FROM r GROUP BY topic, partition
