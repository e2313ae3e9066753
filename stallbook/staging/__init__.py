"""Supplier offer pipeline: ingest files, stage raw JSON, then clean and convert it to products."""
