"""Readers and writers for the feed, the stored tables and the reports."""
