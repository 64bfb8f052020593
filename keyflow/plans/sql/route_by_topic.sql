-- Records and null values written per topic folder.
WITH r AS (SELECT topic, partition, "offset", bool_or(value IS NULL) AS null_value
           FROM wire_log GROUP BY topic, partition, "offset")
SELECT topic, count(*) AS records, count(*) FILTER (WHERE null_value) AS null_values
FROM r GROUP BY topic
