-- Reference result of trips_counted_once in DuckDB SQL; follows the shared batch-layer definitions.
SELECT ridetype, trip_id, copies, versions, start_time, end_time, duration_seconds, distance_miles, pickup_community_area,
       dropoff_community_area, fare, tip, additional_charges, trip_total
FROM (
    SELECT *, 'rideshare' AS ridetype, CAST(sum(n) OVER (PARTITION BY trip_id) AS BIGINT) AS copies, count(*) OVER (PARTITION BY trip_id) AS versions,
        row_number() OVER (PARTITION BY trip_id ORDER BY trip_total DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST,
            duration_seconds DESC NULLS LAST, distance_miles DESC NULLS LAST, pickup_census_tract DESC NULLS LAST, dropoff_census_tract DESC NULLS LAST,
            pickup_community_area DESC NULLS LAST, dropoff_community_area DESC NULLS LAST, fare DESC NULLS LAST, tip DESC NULLS LAST,
            additional_charges DESC NULLS LAST) AS place
    FROM (SELECT *, count(*) AS n FROM rideshare_kept GROUP BY ALL)
) WHERE place = 1
UNION ALL
SELECT ridetype, trip_id, copies, versions, start_time, end_time, duration_seconds, distance_miles, pickup_community_area,
       dropoff_community_area, fare, tip, additional_charges, trip_total
FROM (
    SELECT *, 'taxi' AS ridetype, CAST(sum(n) OVER (PARTITION BY trip_id) AS BIGINT) AS copies, count(*) OVER (PARTITION BY trip_id) AS versions,
        row_number() OVER (PARTITION BY trip_id ORDER BY trip_total DESC NULLS LAST, taxi_id DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST,
            duration_seconds DESC NULLS LAST, distance_miles DESC NULLS LAST, pickup_census_tract DESC NULLS LAST, dropoff_census_tract DESC NULLS LAST,
            pickup_community_area DESC NULLS LAST, dropoff_community_area DESC NULLS LAST, fare DESC NULLS LAST, tip DESC NULLS LAST,
            tolls DESC NULLS LAST, additional_charges DESC NULLS LAST) AS place
    FROM (SELECT *, count(*) AS n FROM taxi_kept GROUP BY ALL)
) WHERE place = 1
