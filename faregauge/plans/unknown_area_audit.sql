-- Reference result of unknown_area_audit in DuckDB SQL; follows the shared batch-layer definitions.
SELECT ridetype, side, area_num, CAST(count(*) AS BIGINT) AS trips FROM (
    SELECT ridetype, 'pickup' AS side, pickup_community_area AS area_num FROM trips_kept
    UNION ALL
    SELECT ridetype, 'dropoff', dropoff_community_area FROM trips_kept)
WHERE area_num IS NOT NULL AND area_num <> '' AND area_num NOT IN (SELECT area_num FROM community_areas)
GROUP BY ALL
