-- Reference result of like_for_like_prices in DuckDB SQL; follows the shared batch-layer definitions.
SELECT a.year, a.month, a.ridetype, CAST(sum(a.num_rides) AS BIGINT) AS num_rides,
       CAST(coalesce(sum(a.num_rides) FILTER (b.year IS NOT NULL), 0) AS BIGINT) AS matched_rides,
       sum(a.trip_total_cents) FILTER (b.year IS NOT NULL) / NULLIF(sum(a.num_rides * (b.trip_total_cents / b.num_rides)), 0) AS price_ratio
FROM serving a LEFT JOIN serving b
  ON CAST(b.year AS INT) = CAST(a.year AS INT) - 1 AND b.trip_total_cents IS NOT NULL AND b.month = a.month AND b.daytype = a.daytype AND b.hour = a.hour
 AND b.pickup_area = a.pickup_area AND b.dropoff_area = a.dropoff_area AND b.ridetype = a.ridetype
WHERE a.trip_total_cents IS NOT NULL
GROUP BY ALL
