"""Structured Streaming jobs that update the layers as files arrive.

Trips can arrive months late and must not be dropped, so streams have no watermark and state never expires.
Spark's state store therefore holds only aggregates per hour, day or file. State that grows with the number of
trips or zones is kept in the output table, and each micro-batch reads only the partitions it affects.
"""
