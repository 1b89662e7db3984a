-- Reference result of weekday_weekend_gap in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year, month, pickup_area, dropoff_area, hour, ridetype,
    c_wd / 100 AS price_per_ride_weekday, c_we / 100 AS price_per_ride_weekend, (c_we - c_wd) / 100 AS gap
FROM (SELECT *,
        sign(t_wd) * ((2 * abs(t_wd) + n_wd) // (2 * n_wd)) AS c_wd,
        sign(t_we) * ((2 * abs(t_we) + n_we) // (2 * n_we)) AS c_we
      FROM (SELECT year, month, pickup_area, dropoff_area, hour, ridetype,
              sum(CASE WHEN daytype = 'Weekday' THEN trip_total_cents END) AS t_wd,
              sum(CASE WHEN daytype = 'Weekday' THEN num_rides END) AS n_wd,
              sum(CASE WHEN daytype = 'Weekend' THEN trip_total_cents END) AS t_we,
              sum(CASE WHEN daytype = 'Weekend' THEN num_rides END) AS n_we
            FROM serving WHERE trip_total_cents IS NOT NULL AND num_rides > 0
            GROUP BY ALL)
      WHERE n_wd IS NOT NULL AND n_we IS NOT NULL)
