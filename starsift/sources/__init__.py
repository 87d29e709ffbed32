"""Readers and writers for stored collections, raw text files, reports and tables that support upserts."""
