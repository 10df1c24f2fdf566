"""Readers and writers: stored tables, the event topic, and job output tables."""
