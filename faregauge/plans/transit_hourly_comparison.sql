-- Reference result of transit_hourly_comparison in DuckDB SQL; follows the shared batch-layer definitions.
SELECT x.*, r.day_type, r.bus_count, r.rail_count, r.total_count FROM (SELECT coalesce(rs.service_date, tx.service_date) AS service_date,
    coalesce(rs.year, tx.year) AS year, coalesce(rs.month_num, tx.month_num) AS month_num,
    coalesce(rs.day_of_week, tx.day_of_week) AS day_of_week, coalesce(rs.hour, tx.hour) AS hour,
    coalesce(rs.pickup_community_area, tx.pickup_community_area) AS pickup_community_area,
    coalesce(rs.dropoff_community_area, tx.dropoff_community_area) AS dropoff_community_area,
    rs.duration_seconds AS duration_seconds_rs, tx.duration_seconds AS duration_seconds_taxi,
    rs.miles_tenths AS miles_tenths_rs, tx.miles_tenths AS miles_tenths_taxi,
    rs.trip_total_cents AS trip_total_cents_rs, tx.trip_total_cents AS trip_total_cents_taxi,
    rs.tip_cents AS tip_cents_rs, tx.tip_cents AS tip_cents_taxi,
    rs.num_rides AS num_rides_rs, tx.num_rides AS num_rides_taxi
FROM (SELECT * FROM hourly WHERE ridetype = 'rideshare') rs
FULL OUTER JOIN (SELECT * FROM hourly WHERE ridetype = 'taxi') tx
  ON rs.service_date = tx.service_date AND rs.hour = tx.hour
 AND rs.pickup_community_area = tx.pickup_community_area AND rs.dropoff_community_area = tx.dropoff_community_area) x
LEFT JOIN (
    SELECT service_date,
        CASE WHEN count(*) = 1 THEN any_value(day_type) END AS day_type,
        CASE WHEN count(*) = 1 THEN CAST(any_value(bus_count) AS BIGINT) END AS bus_count,
        CASE WHEN count(*) = 1 THEN CAST(any_value(rail_count) AS BIGINT) END AS rail_count,
        CASE WHEN count(*) = 1 THEN CAST(any_value(total_count) AS BIGINT) END AS total_count
    FROM (SELECT DISTINCT CAST(try_strptime(service_date, '%m/%d/%Y') AS DATE) AS service_date,
                 day_type, bus_count, rail_count, total_count
          FROM transit_ridership
          WHERE service_date IS NOT NULL AND service_date <> '' AND bus_count IS NOT NULL AND rail_count IS NOT NULL
            AND regexp_full_match(service_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))
    WHERE service_date IS NOT NULL
    GROUP BY service_date) r
  ON r.service_date = x.service_date
