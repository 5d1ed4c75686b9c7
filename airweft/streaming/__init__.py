"""Structured Streaming jobs that update tables incrementally as files arrive.

These jobs accept arbitrarily late data, so no watermark could evict state. The queries are therefore
stateless: each micro-batch is merged idempotently into a keyed table, making replay after failure safe.
"""
