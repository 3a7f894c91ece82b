"""Structured Streaming jobs that process the feeds as rows arrive.

Readings can be days late and clocks can be years off, so an event-time watermark would either drop rows
or never advance. Jobs that must retain readings indefinitely therefore store them in date-partitioned tables,
and each batch reads only the partitions it touches. Watermarks are used on arrival time, which is ordered.
"""
