-- Reference result of dropped_trip_audit in DuckDB SQL; follows the shared batch-layer definitions.
SELECT ridetype, reason, CAST(count(*) AS BIGINT) AS trips FROM (
    SELECT ridetype,
        CASE WHEN NOT (start_time IS NOT NULL AND start_time <> '' AND duration_seconds IS NOT NULL AND distance_miles IS NOT NULL) THEN 'incomplete'
             WHEN pickup_community_area IS NULL OR pickup_community_area = '' OR dropoff_community_area IS NULL OR dropoff_community_area = '' THEN 'no_route'
             WHEN pickup_community_area NOT IN (SELECT area_num FROM community_areas)
               OR dropoff_community_area NOT IN (SELECT area_num FROM community_areas) THEN 'unknown_area'
             WHEN NOT coalesce(regexp_full_match(start_time, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
                       AND try_strptime(substr(start_time, 1, 10), '%m/%d/%Y') IS NOT NULL, FALSE) THEN 'bad_time'
             ELSE 'kept' END AS reason
    FROM (SELECT 'rideshare' AS ridetype, start_time, duration_seconds, distance_miles, pickup_community_area, dropoff_community_area FROM rideshare_master
          UNION ALL
          SELECT 'taxi', start_time, duration_seconds, distance_miles, pickup_community_area, dropoff_community_area FROM taxi_master))
GROUP BY ALL
