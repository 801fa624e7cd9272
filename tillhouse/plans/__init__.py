"""Batch jobs: bronze, silver and gold layers, end-to-end pipelines, incremental loads and dashboard queries."""
