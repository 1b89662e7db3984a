"""DataFrame-to-DataFrame steps: ingest, hourly and monthly totals, reports, analyses, audits,
statistics, submissions, message decoding and skew-safe joins."""
