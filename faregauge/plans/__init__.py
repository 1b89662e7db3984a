"""Jobs that wire the steps to storage.

Each job takes (spark, folder) and returns a DataFrame: ``batch_jobs`` (the batch layer and its
stages), ``report_jobs`` (reports and analyses over the serving table), ``audit_jobs`` (audits and
statistics), ``stream_jobs`` (submissions, messages and the speed layer).  ``batch_layer`` writes
every stage once; ``incremental`` keeps a serving table current as trip files arrive; the
``*.sql`` files beside them state expected results in DuckDB SQL for tests.
"""
