-- Reference result of route_slice in DuckDB SQL; follows the shared batch-layer definitions.
SELECT * FROM serving
WHERE year = '2019' AND month = 'December' AND daytype = 'Weekday'
  AND pickup_area = 'Fairhaven Park' AND dropoff_area = 'Verdant Reach'
