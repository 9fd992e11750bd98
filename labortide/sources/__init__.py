"""Readers and writers: raw study tables, CSV outputs, workbooks, storage."""
