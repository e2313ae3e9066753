"""Data quality checks on the exports and feeds."""
