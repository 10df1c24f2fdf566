"""Structured Streaming jobs: alert detection, event archiving and intervention drafting
over the event topic and the alert table."""
