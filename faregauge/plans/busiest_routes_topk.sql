-- Reference result of busiest_routes_topk in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year, month, CAST(rank AS INTEGER) AS rank, pickup_area, dropoff_area, num_rides
FROM (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY num_rides DESC, pickup_area, dropoff_area) AS rank
      FROM (SELECT year, month, pickup_area, dropoff_area, CAST(sum(num_rides) AS BIGINT) AS num_rides
            FROM serving GROUP BY ALL))
WHERE rank <= 10
