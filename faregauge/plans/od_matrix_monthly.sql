-- Reference result of od_matrix_monthly in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year, month, ridetype, pickup_area, dropoff_area,
    CAST(sum(num_rides) AS BIGINT) AS num_rides, CAST(sum(trip_total_cents) AS BIGINT) AS trip_total_cents
FROM serving GROUP BY ALL
