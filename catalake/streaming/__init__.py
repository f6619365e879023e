"""Streaming jobs that incrementally update tables as input arrives.

Input can be arbitrarily late, so a watermark could never safely evict operator state. State is instead
stored in date-partitioned tables, and each micro-batch reads only the partitions it affects. Batch
writes are idempotent, which gives exactly-once results across restarts.
"""
