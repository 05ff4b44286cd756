"""Structured Streaming jobs whose results do not depend on arrival order, batch boundaries or restarts.

Lines and requests can arrive weeks late and must still be processed, so watermarks cannot be used to evict keys.
Spark's state store would then retain every key indefinitely. Where state grows with the data, these jobs store
it in time-partitioned tables instead, and each micro-batch reads only the affected weeks.
"""
