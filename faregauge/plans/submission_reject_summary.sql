-- uses: messages
-- Reference result of submission_reject_summary in DuckDB SQL; follows the shared definitions.
SELECT CAST(submitted_at AS DATE) AS submitted_date, coalesce(reject_reason, 'accepted') AS outcome,
    CAST(count(*) AS BIGINT) AS submissions
FROM intake GROUP BY ALL
