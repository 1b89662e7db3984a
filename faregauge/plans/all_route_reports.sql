-- Reference result of all_route_reports in DuckDB SQL; follows the shared batch-layer definitions.
SELECT r.year, r.month, r.daytype, r.pickup_area, r.dropoff_area, h.hour_of_day, h.hour,
    m.price_per_mile_rs, m.price_per_minute_rs, m.price_per_ride_rs, m.tips_per_ride_rs, m.num_rides_rs,
    m.price_per_mile_taxi, m.price_per_minute_taxi, m.price_per_ride_taxi, m.tips_per_ride_taxi, m.num_rides_taxi
FROM (SELECT DISTINCT year, month, daytype, pickup_area, dropoff_area FROM serving) r
JOIN hours h ON TRUE
LEFT JOIN report_metrics m
  ON m.year = r.year AND m.month = r.month AND m.daytype = r.daytype
 AND m.pickup_area = r.pickup_area AND m.dropoff_area = r.dropoff_area AND m.hour = h.hour
