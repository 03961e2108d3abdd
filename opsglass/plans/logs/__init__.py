"""The log pipeline: parsing, daily indices, triage and log template mining."""
