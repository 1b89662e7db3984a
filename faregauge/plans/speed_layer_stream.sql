-- uses: messages
-- Reference result of speed_layer_stream in DuckDB SQL; follows the shared definitions.
SELECT * FROM stream_counters
