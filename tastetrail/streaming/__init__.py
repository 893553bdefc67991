"""Structured Streaming jobs whose results are independent of arrival order and restarts.

Records can arrive days late and device clocks can be off by years, but no record may be dropped.
These jobs therefore use no watermark and keep their state on disk, in RocksDB or in stored tables.
"""
