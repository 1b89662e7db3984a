-- uses: messages
-- Reference result of submitted_rides_merged in DuckDB SQL; follows the shared definitions.
SELECT year || ':' || month || ':' || daytype || ':' || pickup_area || ':' || dropoff_area || ':' || hour || ':' || ridetype AS key,
    year, month, daytype, pickup_area, dropoff_area, hour, ridetype,
    CAST(sum(duration_seconds) AS BIGINT) AS duration_seconds, CAST(sum(miles_tenths) AS BIGINT) AS miles_tenths,
    CAST(sum(tip_cents) AS BIGINT) AS tip_cents, CAST(sum(additional_charges_cents) AS BIGINT) AS additional_charges_cents,
    CAST(sum(trip_total_cents) AS BIGINT) AS trip_total_cents, CAST(sum(num_rides) AS BIGINT) AS num_rides
FROM (SELECT year, month, daytype, pickup_area, dropoff_area, hour, ridetype, duration_seconds, miles_tenths, tip_cents,
             additional_charges_cents, trip_total_cents, num_rides FROM serving
      UNION ALL
      SELECT year, month, daytype, pickup_community_area, dropoff_community_area, hour, ridetype, duration_seconds,
             miles_tenths, tip_cents, NULL, trip_total_cents, 1 FROM intake
      WHERE reject_reason IS NULL AND pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL)
GROUP BY year, month, daytype, pickup_area, dropoff_area, hour, ridetype
