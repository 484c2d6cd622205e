"""Tables that are updated incrementally as new, late and reissued data arrives.

The tables are plain Parquet, partitioned by period. A merge determines which partitions its input
can affect, reads only the data they depend on, and rewrites only those partitions. Every step is
idempotent, so to recover from a failure, resubmit the interrupted input, alone or together with
newer input. Each table supports only one writer at a time.
"""
