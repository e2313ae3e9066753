"""Summary tables: materialized aggregates that are cheap to read but stale until refreshed."""
