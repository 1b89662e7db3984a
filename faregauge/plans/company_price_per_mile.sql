-- Reference result of company_price_per_mile in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year, month_num, company, trips, miles_tenths, trip_total_cents,
    CASE WHEN miles_tenths <> 0 THEN sign(10 * trip_total_cents) * sign(miles_tenths)
         * ((2 * abs(10 * trip_total_cents) + abs(miles_tenths)) // (2 * abs(miles_tenths))) / 100 END AS price_per_mile,
    CASE WHEN trips <> 0 THEN sign(tip_cents) * ((2 * abs(tip_cents) + trips) // (2 * trips)) / 100 END AS tips_per_ride
FROM (
    SELECT substr(start_time, 7, 4) AS year, substr(start_time, 1, 2) AS month_num, company,
        CAST(count(*) AS BIGINT) AS trips,
        CAST(floor(sum(distance_miles) * 10) AS BIGINT) AS miles_tenths,
        CAST(floor(sum(tip) * 100) AS BIGINT) AS tip_cents,
        CAST(floor(sum(trip_total) * 100) AS BIGINT) AS trip_total_cents
    FROM (SELECT *, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
                         THEN try_strptime(substr(start_time, 1, 10), '%m/%d/%Y') END AS d
          FROM taxi_kept)
    WHERE d IS NOT NULL AND company IS NOT NULL AND trip_total IS NOT NULL
    GROUP BY ALL)
