"""Structured Streaming: the submission publisher, the speed layer, running counters, compaction
and the versioned serving upsert."""
