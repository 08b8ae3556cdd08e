"""Multi-step jobs that persist their results: the genome pipeline, its stages, and incremental deliveries."""
