-- Reference result of taxi_shifts in DuckDB SQL; follows the shared batch-layer definitions.
SELECT taxi_id, min(begin) AS shift_start, max(finish) AS shift_end, count(*) AS trips, CAST(sum(seconds) AS BIGINT) AS ride_seconds,
       CAST(sum(trip_total) * 100 AS BIGINT) AS trip_total_cents
FROM (
    SELECT *, sum(CASE WHEN latest IS NULL OR begin > latest + INTERVAL 4 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY taxi_id ORDER BY begin, finish ROWS UNBOUNDED PRECEDING) AS shift
    FROM (
        SELECT *, max(finish) OVER (PARTITION BY taxi_id ORDER BY begin, finish ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
        FROM (
            SELECT taxi_id, begin, greatest(duration_seconds, 0) AS seconds, begin + to_seconds(greatest(duration_seconds, 0)) AS finish, trip_total
            FROM (SELECT *, try_strptime(start_time, '%m/%d/%Y %I:%M:%S %p') AS begin FROM taxi_kept
                  WHERE regexp_full_match(start_time, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)'))
            WHERE begin IS NOT NULL AND taxi_id IS NOT NULL
        )
    )
) GROUP BY taxi_id, shift
