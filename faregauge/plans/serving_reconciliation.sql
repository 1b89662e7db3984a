-- Reference result of serving_reconciliation in DuckDB SQL; follows the shared batch-layer definitions.
SELECT t.ridetype,
    CAST(coalesce(k.n, 0) AS BIGINT) AS trips_kept, CAST(coalesce(s.n, 0) AS BIGINT) AS serving_rides,
    CAST(coalesce(w.n, 0) AS BIGINT) AS wide_rides,
    coalesce(k.n, 0) = coalesce(s.n, 0) AND coalesce(s.n, 0) = coalesce(w.n, 0) AS matches
FROM (VALUES ('rideshare'), ('taxi')) t(ridetype)
LEFT JOIN (SELECT ridetype, count(*) AS n FROM trips_kept
           WHERE pickup_community_area IN (SELECT area_num FROM community_areas)
             AND dropoff_community_area IN (SELECT area_num FROM community_areas)
           GROUP BY ridetype) k ON k.ridetype = t.ridetype
LEFT JOIN (SELECT ridetype, sum(num_rides) AS n FROM monthly_long GROUP BY ridetype) s ON s.ridetype = t.ridetype
LEFT JOIN (SELECT ridetype, sum(num_rides) AS n FROM monthly_long GROUP BY ridetype) w ON w.ridetype = t.ridetype
