"""Incident investigation: error sources, impact and root cause analysis."""
