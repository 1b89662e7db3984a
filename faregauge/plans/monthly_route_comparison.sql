-- Reference result of monthly_route_comparison in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year || ':' || month || ':' || daytype || ':' || pickup_area || ':' || dropoff_area || ':' || hour AS key,
    year, month, daytype, pickup_area, dropoff_area, hour,
    CAST(sum(CASE WHEN ridetype = 'rideshare' THEN duration_seconds END) AS BIGINT) AS duration_seconds_rs,
    CAST(sum(CASE WHEN ridetype = 'taxi' THEN duration_seconds END) AS BIGINT) AS duration_seconds_taxi,
    CAST(sum(CASE WHEN ridetype = 'rideshare' THEN miles_tenths END) AS BIGINT) AS miles_tenths_rs,
    CAST(sum(CASE WHEN ridetype = 'taxi' THEN miles_tenths END) AS BIGINT) AS miles_tenths_taxi,
    CAST(sum(CASE WHEN ridetype = 'rideshare' THEN trip_total_cents END) AS BIGINT) AS trip_total_cents_rs,
    CAST(sum(CASE WHEN ridetype = 'taxi' THEN trip_total_cents END) AS BIGINT) AS trip_total_cents_taxi,
    CAST(sum(CASE WHEN ridetype = 'rideshare' THEN tip_cents END) AS BIGINT) AS tip_cents_rs,
    CAST(sum(CASE WHEN ridetype = 'taxi' THEN tip_cents END) AS BIGINT) AS tip_cents_taxi,
    CAST(sum(CASE WHEN ridetype = 'rideshare' THEN num_rides END) AS BIGINT) AS num_rides_rs,
    CAST(sum(CASE WHEN ridetype = 'taxi' THEN num_rides END) AS BIGINT) AS num_rides_taxi
FROM monthly_long
GROUP BY year, month, daytype, pickup_area, dropoff_area, hour
