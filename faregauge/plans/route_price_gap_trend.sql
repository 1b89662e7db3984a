-- Reference result of route_price_gap_trend in DuckDB SQL; follows the shared batch-layer definitions.
SELECT pickup_area, dropoff_area, hour, year, month,
    c_rs / 100 AS price_per_mile_rs, c_taxi / 100 AS price_per_mile_taxi, (c_rs - c_taxi) / 100 AS gap
FROM (SELECT *,
        sign(t_rs) * ((2 * abs(10 * t_rs) + m_rs) // (2 * m_rs)) AS c_rs,
        sign(t_taxi) * ((2 * abs(10 * t_taxi) + m_taxi) // (2 * m_taxi)) AS c_taxi
      FROM (SELECT pickup_area, dropoff_area, hour, year, month,
              sum(CASE WHEN ridetype = 'rideshare' THEN trip_total_cents END) AS t_rs,
              sum(CASE WHEN ridetype = 'rideshare' THEN miles_tenths END) AS m_rs,
              sum(CASE WHEN ridetype = 'taxi' THEN trip_total_cents END) AS t_taxi,
              sum(CASE WHEN ridetype = 'taxi' THEN miles_tenths END) AS m_taxi
            FROM serving WHERE trip_total_cents IS NOT NULL AND miles_tenths > 0
            GROUP BY ALL)
      WHERE m_rs IS NOT NULL AND m_taxi IS NOT NULL)
