-- uses: messages
-- Reference result of merged_serving in DuckDB SQL; follows the shared definitions.
SELECT * FROM merged
