"""Streaming jobs that incrementally update stored tables as files arrive.

Filings can be amended or arrive months late, and late rows must not be dropped, so a watermark could
never evict any state. State is therefore persisted as Parquet in the job's store rather than held in
executor memory. Each micro-batch identifies the affected keys and updates only those.
"""
