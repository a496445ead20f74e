"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Results must be exact however late the data arrives, so watermarks cannot be used to drop rows, and Spark's
state store would grow without bound. The stored tables hold the state instead: each micro-batch reads only
the affected day partitions and applies an idempotent, order-independent merge. Replaying a batch after a
failure is therefore a no-op.
"""
