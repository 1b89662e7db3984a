-- Reference result of hourly_route_comparison in DuckDB SQL; follows the shared batch-layer definitions.
SELECT coalesce(rs.service_date, tx.service_date) AS service_date,
    coalesce(rs.year, tx.year) AS year, coalesce(rs.month_num, tx.month_num) AS month_num,
    coalesce(rs.day_of_week, tx.day_of_week) AS day_of_week, coalesce(rs.hour, tx.hour) AS hour,
    coalesce(rs.pickup_community_area, tx.pickup_community_area) AS pickup_community_area,
    coalesce(rs.dropoff_community_area, tx.dropoff_community_area) AS dropoff_community_area,
    rs.duration_seconds AS duration_seconds_rs, tx.duration_seconds AS duration_seconds_taxi,
    rs.miles_tenths AS miles_tenths_rs, tx.miles_tenths AS miles_tenths_taxi,
    rs.trip_total_cents AS trip_total_cents_rs, tx.trip_total_cents AS trip_total_cents_taxi,
    rs.tip_cents AS tip_cents_rs, tx.tip_cents AS tip_cents_taxi,
    rs.num_rides AS num_rides_rs, tx.num_rides AS num_rides_taxi
FROM (SELECT * FROM hourly WHERE ridetype = 'rideshare') rs
FULL OUTER JOIN (SELECT * FROM hourly WHERE ridetype = 'taxi') tx
  ON rs.service_date = tx.service_date AND rs.hour = tx.hour
 AND rs.pickup_community_area = tx.pickup_community_area AND rs.dropoff_community_area = tx.dropoff_community_area
