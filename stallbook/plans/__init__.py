"""Pipelines that orchestrate multiple jobs in a single run."""
