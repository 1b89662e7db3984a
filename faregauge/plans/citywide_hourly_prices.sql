-- Reference result of citywide_hourly_prices in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year, month, daytype, hour, ridetype,
    CASE WHEN m <> 0 THEN sign(10 * t) * sign(m) * ((2 * abs(10 * t) + abs(m)) // (2 * abs(m))) / 100 END AS price_per_mile,
    CASE WHEN d <> 0 THEN sign(60 * t) * sign(d) * ((2 * abs(60 * t) + abs(d)) // (2 * abs(d))) / 100 END AS price_per_minute,
    CASE WHEN n <> 0 THEN sign(t) * sign(n) * ((2 * abs(t) + abs(n)) // (2 * abs(n))) / 100 END AS price_per_ride,
    CASE WHEN n <> 0 THEN sign(tp) * sign(n) * ((2 * abs(tp) + abs(n)) // (2 * abs(n))) / 100 END AS tips_per_ride,
    CAST(n AS BIGINT) AS num_rides
FROM (SELECT year, month, daytype, hour, ridetype, sum(duration_seconds) AS d, sum(miles_tenths) AS m, sum(tip_cents) AS tp,
             sum(trip_total_cents) AS t, sum(num_rides) AS n
      FROM serving GROUP BY year, month, daytype, hour, ridetype)
