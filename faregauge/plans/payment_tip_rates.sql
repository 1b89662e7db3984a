-- Reference result of payment_tip_rates in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year, month_num, payment_type, trips, tip_cents, trip_total_cents,
    CASE WHEN trip_total_cents <> 0 THEN tip_cents / trip_total_cents END AS tip_share
FROM (
    SELECT substr(start_time, 7, 4) AS year, substr(start_time, 1, 2) AS month_num, payment_type,
        CAST(count(*) AS BIGINT) AS trips,
        CAST(floor(sum(tip) * 100) AS BIGINT) AS tip_cents,
        CAST(floor(sum(trip_total) * 100) AS BIGINT) AS trip_total_cents
    FROM (SELECT *, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
                         THEN try_strptime(substr(start_time, 1, 10), '%m/%d/%Y') END AS d
          FROM taxi_kept)
    WHERE d IS NOT NULL AND payment_type IS NOT NULL AND trip_total IS NOT NULL
    GROUP BY ALL)
