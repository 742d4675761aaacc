"""Structured Streaming jobs: landing dropped files, silver events, live revenue and session counters."""
