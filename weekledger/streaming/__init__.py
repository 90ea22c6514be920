"""Structured Streaming jobs that incrementally update stored results as rows arrive.

The jobs never drop late data, so they use no watermarks, and results are independent of arrival
order. Long-lived state is kept in stored tables partitioned by date, and each micro-batch reads
only the partitions it needs. A job resumes when restarted with the same output directory.
"""
