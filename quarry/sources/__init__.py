"""Scans and sinks: warehouse tables, delimited text, JSON, workbooks, databases and HTTP."""
