-- uses: messages
-- Reference result of serving_load_ledger in DuckDB SQL; follows the shared definitions.
SELECT load, year, month, count(*) FILTER (known IS NULL) AS keys_added, count(*) FILTER (known IS NOT NULL) AS keys_changed,
       CAST(sum(num_rides) AS BIGINT) AS rides_added, CAST(sum(trip_total_cents) AS BIGINT) AS trip_total_cents_added
FROM (
    SELECT ridetype || '_trips' AS load, year, month, num_rides, trip_total_cents, NULL AS known FROM serving
    UNION ALL
    SELECT 'ride_reports', s.year, s.month, s.num_rides, s.trip_total_cents, b.num_rides
    FROM stream_counters s LEFT JOIN serving b USING (year, month, daytype, pickup_area, dropoff_area, hour, ridetype)
)
GROUP BY ALL
