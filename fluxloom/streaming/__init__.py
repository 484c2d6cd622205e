"""Structured Streaming jobs that incrementally update tables from live feeds.

Sample files arrive up to weeks late and may supersede samples that were already processed. A
watermark would either drop them or delay every result, and without one the state store would grow
to the size of the archive. The jobs therefore publish results immediately and update them as late
data arrives. Sample state is kept in partitioned tables, and each micro-batch reads only the
partitions it needs.
"""
