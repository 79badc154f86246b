"""Structured Streaming jobs over the arriving metric feed.

Each job reads metric files as a stream with a declared schema and applies
every micro-batch through ``foreachBatch`` into versioned tables. A version
is committed together with the micro-batch id, so a restart from the
streaming checkpoint skips batches that were already committed: output is
exactly once even though ``foreachBatch`` may replay a batch.
"""
