"""Structured Streaming jobs that update tables as Parquet files arrive.

Source data can be arbitrarily late and duplicates can arrive months apart, so no job sets a watermark and late data
is never dropped. The trade-off is unbounded state growth, so state is kept on disk in RocksDB.
"""
