"""Readers and writers: sales logs, workbooks, forecast CSV exports, model tables."""
