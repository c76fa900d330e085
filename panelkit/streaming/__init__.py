"""Incremental jobs over the correction feed and delivered files (Structured Streaming).

Every job runs ``readStream`` -> transformations -> ``writeStream`` with a
checkpoint, so a stopped job resumes where it left off.  Keyed results are
upserted per micro-batch into an append-only update log
(:mod:`panelkit.streaming.update_log`); readers take the latest committed
version of each key.
"""
