-- uses: messages
-- Reference result of exported_month_handover in DuckDB SQL; follows the shared definitions.
SELECT key, year, month, daytype, pickup_area, dropoff_area, hour, ridetype,
    duration_seconds, miles_tenths, tip_cents, additional_charges_cents, trip_total_cents, num_rides
FROM serving
UNION ALL
SELECT key, year, month, daytype, pickup_area, dropoff_area, hour, ridetype,
    duration_seconds, miles_tenths, tip_cents, CAST(NULL AS BIGINT), trip_total_cents, num_rides
FROM stream_counters AS s
WHERE NOT EXISTS (SELECT 1 FROM serving AS b WHERE b.year = s.year AND b.month = s.month AND b.ridetype = s.ridetype)
