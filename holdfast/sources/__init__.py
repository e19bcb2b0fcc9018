"""Data sources and storage: explicit schemas, CSV export readers and idempotent table writes."""
