"""Structured Streaming jobs that process all available data and exit, so any scheduler can run them.

Late data must never be dropped, so a watermark could never evict state. Each job therefore
keeps its state in a partitioned table instead of the executors' state store, and a
micro-batch reads and writes only the affected partitions. Every update is idempotent.
"""
