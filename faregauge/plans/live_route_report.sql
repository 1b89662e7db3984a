-- uses: messages
-- Reference result of live_route_report in DuckDB SQL; follows the shared definitions.
SELECT h.hour_of_day, h.hour,
    m.price_per_mile_rs, m.price_per_minute_rs, m.price_per_ride_rs, m.tips_per_ride_rs, m.num_rides_rs,
    m.price_per_mile_taxi, m.price_per_minute_taxi, m.price_per_ride_taxi, m.tips_per_ride_taxi, m.num_rides_taxi
FROM hours h
LEFT JOIN (SELECT * FROM live_metrics
           WHERE year = '2019' AND month = 'December' AND daytype = 'Weekday'
             AND pickup_area = 'Fairhaven Park' AND dropoff_area = 'Verdant Reach') m
  ON m.hour = h.hour
ORDER BY h.hour_of_day
