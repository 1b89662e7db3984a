-- Reference result of requested_route_reports in DuckDB SQL; follows the shared batch-layer definitions.
SELECT q.request_id, h.hour_of_day, h.hour,
    m.price_per_mile_rs, m.price_per_minute_rs, m.price_per_ride_rs, m.tips_per_ride_rs, m.num_rides_rs,
    m.price_per_mile_taxi, m.price_per_minute_taxi, m.price_per_ride_taxi, m.tips_per_ride_taxi, m.num_rides_taxi
FROM report_requests q
JOIN hours h ON TRUE
LEFT JOIN report_metrics m
  ON m.year = q.year AND m.month = q.month AND m.daytype = q.daytype
 AND m.pickup_area = q.pickup_area AND m.dropoff_area = q.dropoff_area AND m.hour = h.hour
