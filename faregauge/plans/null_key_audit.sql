-- Reference result of null_key_audit in DuckDB SQL; follows the shared batch-layer definitions.
SELECT pickup_area, dropoff_area, ridetype,
    CAST(sum(duration_seconds) AS BIGINT) AS duration_seconds, CAST(sum(miles_tenths) AS BIGINT) AS miles_tenths,
    CAST(sum(tip_cents) AS BIGINT) AS tip_cents, CAST(sum(additional_charges_cents) AS BIGINT) AS additional_charges_cents,
    CAST(sum(trip_total_cents) AS BIGINT) AS trip_total_cents, CAST(sum(num_rides) AS BIGINT) AS num_rides
FROM monthly_long WHERE year IS NULL
GROUP BY pickup_area, dropoff_area, ridetype
