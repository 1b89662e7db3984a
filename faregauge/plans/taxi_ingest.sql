-- Reference result of taxi_ingest in DuckDB SQL; follows the shared batch-layer definitions.
SELECT * FROM taxi_kept
