-- uses: messages
-- Reference result of live_price_watch in DuckDB SQL; follows the shared definitions.
SELECT service_date, h.hour, h.ridetype, num_rides, price_per_mile, usual_price_per_mile, price_per_mile / NULLIF(usual_price_per_mile, 0) AS price_ratio
FROM (
    SELECT CAST(arrival_ts AS DATE) AS service_date, strftime(arrival_ts, '%I%p') AS hour, ridetype, count(*) AS num_rides,
        CASE WHEN sum(miles_tenths) <> 0 THEN round(CAST(10 * sum(trip_total_cents) AS DECIMAL(38, 6)) / CAST(sum(miles_tenths) AS DOUBLE)) / 100 END AS price_per_mile
    FROM decoded JOIN ride_reports USING (msg_offset) WHERE reject_reason IS NULL
    GROUP BY ALL
) h LEFT JOIN (
    SELECT daytype, hour, ridetype,
        CASE WHEN sum(miles_tenths) <> 0 THEN round(CAST(10 * sum(trip_total_cents) AS DECIMAL(38, 6)) / CAST(sum(miles_tenths) AS DOUBLE)) / 100 END AS usual_price_per_mile
    FROM serving GROUP BY ALL
) u ON u.hour = h.hour AND u.ridetype = h.ridetype AND u.daytype = CASE WHEN dayofweek(service_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END
