"""Structured Streaming landing of arriving rows and running totals."""
