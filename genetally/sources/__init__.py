"""Readers and writers for Parquet tables, VCF deliveries, versioned outputs and TSV exports."""
