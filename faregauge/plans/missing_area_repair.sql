-- Reference result of missing_area_repair in DuckDB SQL; follows the shared batch-layer definitions.
, sent AS (
    SELECT 'rideshare' AS ridetype, pickup_census_tract AS pt, dropoff_census_tract AS dt, pickup_community_area AS pa, dropoff_community_area AS da FROM rideshare_kept
    UNION ALL
    SELECT 'taxi', pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area FROM taxi_kept
),
meant AS (
    SELECT *, NULLIF(ltrim(regexp_replace(pa, '^\s+|\s+$', '', 'g'), '0'), '') AS pn, NULLIF(ltrim(regexp_replace(da, '^\s+|\s+$', '', 'g'), '0'), '') AS dn FROM sent
),
tracts AS (
    SELECT tract, min(area) AS area FROM (SELECT pt AS tract, pn AS area FROM meant UNION ALL SELECT dt, dn FROM meant)
    WHERE area IS NOT NULL AND regexp_matches(tract, '\S') GROUP BY tract HAVING count(DISTINCT area) = 1
)
SELECT ridetype, p.area_name AS pickup_area, d.area_name AS dropoff_area,
       count(*) FILTER (pa IS NOT DISTINCT FROM p.area_num AND da IS NOT DISTINCT FROM d.area_num) AS trips_kept,
       count(*) FILTER (NOT (pa IS NOT DISTINCT FROM p.area_num AND da IS NOT DISTINCT FROM d.area_num)) AS trips_recovered
FROM meant LEFT JOIN tracts x ON x.tract = pt LEFT JOIN tracts y ON y.tract = dt
JOIN community_areas p ON p.area_num = coalesce(pn, x.area) JOIN community_areas d ON d.area_num = coalesce(dn, y.area)
GROUP BY ALL
