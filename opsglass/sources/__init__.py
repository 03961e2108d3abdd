"""Readers for input tables and log files, and writers for job output tables."""
