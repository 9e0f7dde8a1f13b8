"""Structured Streaming jobs that incrementally update stored tables.

The feeds send corrections hours or days later, so these jobs use no watermark and never drop late
data. History is kept in tables partitioned by day rather than in the state store. Once a stream has
caught up, its table matches the batch model over the same input.
"""
