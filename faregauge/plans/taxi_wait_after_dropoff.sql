-- Reference result of taxi_wait_after_dropoff in DuckDB SQL; follows the shared batch-layer definitions.
, rides AS (
    SELECT taxi_id, dropoff_community_area AS area, begin, begin + to_seconds(greatest(duration_seconds, 0)) AS finish
    FROM (SELECT *, try_strptime(start_time, '%m/%d/%Y %I:%M:%S %p') AS begin FROM taxi_kept
          WHERE regexp_full_match(start_time, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)'))
    WHERE begin IS NOT NULL AND taxi_id IS NOT NULL
),
waits AS (
    SELECT area, strftime(finish, '%I%p') AS hour,
        CASE WHEN EXISTS (SELECT 1 FROM rides o WHERE o.taxi_id = r.taxi_id AND o.begin = r.finish AND o.finish > o.begin) THEN 0
             ELSE epoch((SELECT min(o.begin) FROM rides o WHERE o.taxi_id = r.taxi_id AND o.begin > r.finish)) - epoch(r.finish) END AS wait
    FROM rides r
    WHERE NOT EXISTS (SELECT 1 FROM rides o WHERE o.taxi_id = r.taxi_id AND o.begin < r.finish AND o.finish > r.finish)
)
SELECT area_name AS dropoff_area, hour, count(*) AS dropoffs, count(*) FILTER (wait <= 14400) AS waits, avg(wait) FILTER (wait <= 14400) AS avg_wait_seconds
FROM waits JOIN community_areas ON area_num = area
GROUP BY ALL
