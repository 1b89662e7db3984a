-- Reference result of rideshare_ingest in DuckDB SQL; follows the shared batch-layer definitions.
SELECT * FROM rideshare_kept
