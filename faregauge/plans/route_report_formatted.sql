-- Reference result of route_report_formatted in DuckDB SQL; follows the shared batch-layer definitions.
SELECT h.hour_of_day, substr(h.hour, 1, 2) || ' ' || substr(h.hour, 3, 2) AS hour_label,
    coalesce(CAST(CAST(m.price_per_mile_rs AS DECIMAL(20,2)) AS VARCHAR), '-') AS price_per_mile_rs,
    coalesce(CAST(CAST(m.price_per_minute_rs AS DECIMAL(20,2)) AS VARCHAR), '-') AS price_per_minute_rs,
    coalesce(CAST(CAST(m.price_per_ride_rs AS DECIMAL(20,2)) AS VARCHAR), '-') AS price_per_ride_rs,
    coalesce(CAST(CAST(m.tips_per_ride_rs AS DECIMAL(20,2)) AS VARCHAR), '-') AS tips_per_ride_rs,
    coalesce(CAST(m.num_rides_rs AS VARCHAR), '-') AS num_rides_rs,
    coalesce(CAST(CAST(m.price_per_mile_taxi AS DECIMAL(20,2)) AS VARCHAR), '-') AS price_per_mile_taxi,
    coalesce(CAST(CAST(m.price_per_minute_taxi AS DECIMAL(20,2)) AS VARCHAR), '-') AS price_per_minute_taxi,
    coalesce(CAST(CAST(m.price_per_ride_taxi AS DECIMAL(20,2)) AS VARCHAR), '-') AS price_per_ride_taxi,
    coalesce(CAST(CAST(m.tips_per_ride_taxi AS DECIMAL(20,2)) AS VARCHAR), '-') AS tips_per_ride_taxi,
    coalesce(CAST(m.num_rides_taxi AS VARCHAR), '-') AS num_rides_taxi
FROM hours h
LEFT JOIN (SELECT * FROM report_metrics
           WHERE year = '2019' AND month = 'December' AND daytype = 'Weekday'
             AND pickup_area = 'Fairhaven Park' AND dropoff_area = 'Verdant Reach') m
  ON m.hour = h.hour
ORDER BY h.hour_of_day
