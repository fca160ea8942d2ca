"""Structured Streaming jobs over the post feed.

Every job reads the feed (offset, received_at, value) as a stream and handles each
micro-batch in ``foreachBatch``: the batch is parsed once, persisted, and fanned out to
its outputs. Outputs are folders partitioned by ``batch_id`` and only ever appended to;
readers resolve them (latest version per post id, or one message per feed offset), so a
micro-batch replayed after a failure changes nothing, and no output is ever deleted.
"""
