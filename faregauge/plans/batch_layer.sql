-- Shared definitions of the batch layer in DuckDB SQL, over the raw tables
-- rideshare_trips, taxi_trips and community_areas.  Each reference query is
-- "WITH <these definitions> <its own SELECT>".
rideshare_master AS (
    SELECT trip_id, start_time, end_time,
        TRY_CAST(NULLIF(regexp_extract(duration_seconds, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS duration_seconds,
        CASE WHEN regexp_full_match(distance_miles, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             THEN TRY_CAST(distance_miles AS DECIMAL(18,6)) END AS distance_miles,
        pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
        CAST(fare AS DECIMAL(12,2)) AS fare, CAST(tip AS DECIMAL(12,2)) AS tip,
        CAST(additional_charges AS DECIMAL(12,2)) AS additional_charges,
        CAST(trip_total AS DECIMAL(12,2)) AS trip_total,
        shared_trip_authorized, CAST(number_pools AS BIGINT) AS number_pools,
        pickup_centroid_latitude, pickup_centroid_longitude, pickup_centroid_location,
        dropoff_centroid_latitude, dropoff_centroid_longitude, dropoff_centroid_location
    FROM rideshare_trips
),
rideshare_kept AS (
    SELECT * FROM rideshare_master
    WHERE start_time IS NOT NULL AND start_time <> '' AND duration_seconds IS NOT NULL AND distance_miles IS NOT NULL
),
taxi_master AS (
    SELECT trip_id, taxi_id, start_time, end_time,
        TRY_CAST(NULLIF(regexp_extract(duration_seconds, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS duration_seconds,
        CASE WHEN regexp_full_match(distance_miles, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             THEN TRY_CAST(distance_miles AS DECIMAL(18,6)) END AS distance_miles,
        pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
        CAST(fare AS DECIMAL(12,2)) AS fare, CAST(tip AS DECIMAL(12,2)) AS tip,
        CAST(tolls AS DECIMAL(12,2)) AS tolls,
        CAST(additional_charges AS DECIMAL(12,2)) AS additional_charges,
        CAST(trip_total AS DECIMAL(12,2)) AS trip_total,
        payment_type, company,
        pickup_centroid_latitude, pickup_centroid_longitude, pickup_centroid_location,
        dropoff_centroid_latitude, dropoff_centroid_longitude, dropoff_centroid_location
    FROM taxi_trips
),
taxi_kept AS (
    SELECT * FROM taxi_master
    WHERE start_time IS NOT NULL AND start_time <> '' AND duration_seconds IS NOT NULL AND distance_miles IS NOT NULL
),
trips_kept AS (
    SELECT 'rideshare' AS ridetype, start_time, duration_seconds, distance_miles, pickup_community_area,
           dropoff_community_area, fare, tip, additional_charges, trip_total, shared_trip_authorized
    FROM rideshare_kept
    UNION ALL
    SELECT 'taxi', start_time, duration_seconds, distance_miles, pickup_community_area,
           dropoff_community_area, fare, tip, additional_charges, trip_total, NULL
    FROM taxi_kept
),
trips_timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
             THEN CAST(try_strptime(substr(start_time, 1, 10), '%m/%d/%Y') AS DATE) END AS service_date
    FROM trips_kept
),
hourly AS (
    SELECT
        CASE WHEN service_date IS NOT NULL THEN substr(start_time, 7, 4) END AS year,
        CASE WHEN service_date IS NOT NULL THEN substr(start_time, 1, 2) END AS month_num,
        service_date,
        CAST(dayofweek(service_date) + 1 AS INTEGER) AS day_of_week,
        CASE WHEN service_date IS NOT NULL THEN substr(start_time, 12, 2) || substr(start_time, 21, 2) END AS hour,
        pickup_community_area, dropoff_community_area,
        CAST(sum(duration_seconds) AS BIGINT) AS duration_seconds,
        CAST(floor(sum(distance_miles) * 10) AS BIGINT) AS miles_tenths,
        CAST(floor(sum(fare) * 100) AS BIGINT) AS fare_cents,
        CAST(floor(sum(tip) * 100) AS BIGINT) AS tip_cents,
        CAST(floor(sum(additional_charges) * 100) AS BIGINT) AS additional_charges_cents,
        CAST(floor(sum(trip_total) * 100) AS BIGINT) AS trip_total_cents,
        CAST(count(*) FILTER (WHERE shared_trip_authorized = 'true') AS BIGINT) AS rideshare_pool_authorized,
        CAST(count(*) AS BIGINT) AS num_rides,
        ridetype
    FROM trips_timed
    WHERE pickup_community_area IS NOT NULL AND pickup_community_area <> ''
      AND dropoff_community_area IS NOT NULL AND dropoff_community_area <> ''
    GROUP BY ALL
),
monthly_long AS (
    SELECT h.year,
        strftime(make_date(2000, CAST(h.month_num AS INTEGER), 1), '%B') AS month,
        CASE WHEN h.day_of_week IN (1, 7) THEN 'Weekend' WHEN h.day_of_week BETWEEN 2 AND 6 THEN 'Weekday' END AS daytype,
        p.area_name AS pickup_area, d.area_name AS dropoff_area, h.hour, h.ridetype,
        CAST(sum(h.duration_seconds) AS BIGINT) AS duration_seconds,
        CAST(sum(h.miles_tenths) AS BIGINT) AS miles_tenths,
        CAST(sum(h.tip_cents) AS BIGINT) AS tip_cents,
        CAST(sum(h.additional_charges_cents) AS BIGINT) AS additional_charges_cents,
        CAST(sum(h.trip_total_cents) AS BIGINT) AS trip_total_cents,
        CAST(sum(h.num_rides) AS BIGINT) AS num_rides
    FROM hourly h
    JOIN community_areas p ON p.area_num = h.pickup_community_area
    JOIN community_areas d ON d.area_num = h.dropoff_community_area
    GROUP BY ALL
),
serving AS (
    SELECT year || ':' || month || ':' || daytype || ':' || pickup_area || ':' || dropoff_area || ':' || hour || ':' || ridetype AS key,
        year, month, daytype, pickup_area, dropoff_area, hour, ridetype,
        duration_seconds, miles_tenths, tip_cents, additional_charges_cents, trip_total_cents, num_rides
    FROM monthly_long
    WHERE year IS NOT NULL AND month IS NOT NULL AND daytype IS NOT NULL AND pickup_area IS NOT NULL
      AND dropoff_area IS NOT NULL AND hour IS NOT NULL AND ridetype IS NOT NULL
),
hours AS (
    SELECT CAST(h AS INTEGER) AS hour_of_day,
        lpad(CAST(((h + 11) % 12) + 1 AS VARCHAR), 2, '0') || CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS hour
    FROM range(24) t(h)
),
report_cells AS (
    SELECT year, month, daytype, pickup_area, dropoff_area, hour,
        sum(CASE WHEN ridetype = 'rideshare' THEN duration_seconds END) AS d_rs,
        sum(CASE WHEN ridetype = 'rideshare' THEN miles_tenths END) AS m_rs,
        sum(CASE WHEN ridetype = 'rideshare' THEN tip_cents END) AS tip_rs,
        sum(CASE WHEN ridetype = 'rideshare' THEN trip_total_cents END) AS t_rs,
        sum(CASE WHEN ridetype = 'rideshare' THEN num_rides END) AS n_rs,
        sum(CASE WHEN ridetype = 'taxi' THEN duration_seconds END) AS d_taxi,
        sum(CASE WHEN ridetype = 'taxi' THEN miles_tenths END) AS m_taxi,
        sum(CASE WHEN ridetype = 'taxi' THEN tip_cents END) AS tip_taxi,
        sum(CASE WHEN ridetype = 'taxi' THEN trip_total_cents END) AS t_taxi,
        sum(CASE WHEN ridetype = 'taxi' THEN num_rides END) AS n_taxi
    FROM serving
    GROUP BY ALL
),
report_metrics AS (
    SELECT year, month, daytype, pickup_area, dropoff_area, hour,
        CASE WHEN m_rs <> 0 THEN sign(10 * t_rs) * sign(m_rs) * ((2 * abs(10 * t_rs) + abs(m_rs)) // (2 * abs(m_rs))) / 100 END AS price_per_mile_rs,
        CASE WHEN d_rs <> 0 THEN sign(60 * t_rs) * sign(d_rs) * ((2 * abs(60 * t_rs) + abs(d_rs)) // (2 * abs(d_rs))) / 100 END AS price_per_minute_rs,
        CASE WHEN n_rs <> 0 THEN sign(t_rs) * sign(n_rs) * ((2 * abs(t_rs) + abs(n_rs)) // (2 * abs(n_rs))) / 100 END AS price_per_ride_rs,
        CASE WHEN n_rs <> 0 THEN sign(tip_rs) * sign(n_rs) * ((2 * abs(tip_rs) + abs(n_rs)) // (2 * abs(n_rs))) / 100 END AS tips_per_ride_rs,
        CAST(n_rs AS BIGINT) AS num_rides_rs,
        CASE WHEN m_taxi <> 0 THEN sign(10 * t_taxi) * sign(m_taxi) * ((2 * abs(10 * t_taxi) + abs(m_taxi)) // (2 * abs(m_taxi))) / 100 END AS price_per_mile_taxi,
        CASE WHEN d_taxi <> 0 THEN sign(60 * t_taxi) * sign(d_taxi) * ((2 * abs(60 * t_taxi) + abs(d_taxi)) // (2 * abs(d_taxi))) / 100 END AS price_per_minute_taxi,
        CASE WHEN n_taxi <> 0 THEN sign(t_taxi) * sign(n_taxi) * ((2 * abs(t_taxi) + abs(n_taxi)) // (2 * abs(n_taxi))) / 100 END AS price_per_ride_taxi,
        CASE WHEN n_taxi <> 0 THEN sign(tip_taxi) * sign(n_taxi) * ((2 * abs(tip_taxi) + abs(n_taxi)) // (2 * abs(n_taxi))) / 100 END AS tips_per_ride_taxi,
        CAST(n_taxi AS BIGINT) AS num_rides_taxi
    FROM report_cells
)
