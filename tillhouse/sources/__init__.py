"""Data sources and sinks: the raw zone, feed definitions and lakehouse tables."""
