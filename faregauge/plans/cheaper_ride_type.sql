-- Reference result of cheaper_ride_type in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year, month, daytype, pickup_area, dropoff_area, hour,
    sign(t_rs) * ((2 * abs(10 * t_rs) + m_rs) // (2 * m_rs)) / 100 AS price_per_mile_rs,
    sign(t_taxi) * ((2 * abs(10 * t_taxi) + m_taxi) // (2 * m_taxi)) / 100 AS price_per_mile_taxi,
    CASE WHEN CAST(t_rs AS HUGEINT) * m_taxi < CAST(t_taxi AS HUGEINT) * m_rs THEN 'rideshare'
         WHEN CAST(t_rs AS HUGEINT) * m_taxi > CAST(t_taxi AS HUGEINT) * m_rs THEN 'taxi' ELSE 'tie' END AS cheaper
FROM (SELECT year, month, daytype, pickup_area, dropoff_area, hour,
        sum(CASE WHEN ridetype = 'rideshare' THEN trip_total_cents END) AS t_rs,
        sum(CASE WHEN ridetype = 'rideshare' THEN miles_tenths END) AS m_rs,
        sum(CASE WHEN ridetype = 'taxi' THEN trip_total_cents END) AS t_taxi,
        sum(CASE WHEN ridetype = 'taxi' THEN miles_tenths END) AS m_taxi
      FROM serving WHERE trip_total_cents IS NOT NULL AND miles_tenths > 0
      GROUP BY ALL)
WHERE m_rs IS NOT NULL AND m_taxi IS NOT NULL
