"""Structured Streaming jobs that update results incrementally as variants, calls and VCF files arrive.

No job uses a watermark, so late data is never dropped and results are independent of arrival order,
batch size and restarts. Use the RocksDB state store for large cohorts.
"""
