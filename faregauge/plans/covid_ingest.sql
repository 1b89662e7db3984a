-- Reference result of covid_ingest in DuckDB SQL; follows the shared batch-layer definitions.
SELECT * FROM covid_daily
WHERE service_date IS NOT NULL AND service_date <> '' AND cases_total IS NOT NULL
