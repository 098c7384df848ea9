"""Data sources and sinks: tables, text files, lists and reports."""
