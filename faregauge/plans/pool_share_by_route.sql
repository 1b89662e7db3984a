-- Reference result of pool_share_by_route in DuckDB SQL; follows the shared batch-layer definitions.
SELECT h.year, strftime(make_date(2000, CAST(h.month_num AS INTEGER), 1), '%B') AS month,
    p.area_name AS pickup_area, d.area_name AS dropoff_area,
    CAST(sum(h.num_rides) AS BIGINT) AS rides, CAST(sum(h.rideshare_pool_authorized) AS BIGINT) AS pooled,
    sum(h.rideshare_pool_authorized) / sum(h.num_rides) AS pool_share
FROM hourly h
JOIN community_areas p ON p.area_num = h.pickup_community_area
JOIN community_areas d ON d.area_num = h.dropoff_community_area
WHERE h.ridetype = 'rideshare' AND h.year IS NOT NULL
GROUP BY ALL
