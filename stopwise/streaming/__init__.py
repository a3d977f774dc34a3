"""Structured Streaming jobs that incrementally update tables as files arrive.

No watermark is used, so late data is never dropped. Every job can be stopped and restarted from its
checkpoint, and its result does not depend on micro-batch boundaries.
"""
