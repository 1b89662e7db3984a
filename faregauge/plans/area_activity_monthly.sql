-- Reference result of area_activity_monthly in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year, month, ridetype, area,
    CAST(sum(CASE WHEN side = 'start' THEN num_rides ELSE 0 END) AS BIGINT) AS rides_started,
    CAST(sum(CASE WHEN side = 'end' THEN num_rides ELSE 0 END) AS BIGINT) AS rides_ended
FROM (SELECT year, month, ridetype, num_rides, 'start' AS side, pickup_area AS area FROM serving
      UNION ALL
      SELECT year, month, ridetype, num_rides, 'end', dropoff_area FROM serving)
GROUP BY year, month, ridetype, area
