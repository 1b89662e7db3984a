-- Reference result of trip_id_duplicates in DuckDB SQL; follows the shared batch-layer definitions.
SELECT 'rideshare' AS ridetype, trip_id, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS c FROM rideshare_trips GROUP BY ALL) GROUP BY trip_id HAVING sum(c) >= 2
UNION ALL
SELECT 'taxi', trip_id, CAST(sum(c) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT *, count(*) AS c FROM taxi_trips GROUP BY ALL) GROUP BY trip_id HAVING sum(c) >= 2
