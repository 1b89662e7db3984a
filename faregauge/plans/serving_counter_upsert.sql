-- uses: messages
-- Reference result of serving_counter_upsert in DuckDB SQL; follows the shared definitions.
SELECT * FROM merged
