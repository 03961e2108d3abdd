"""Audit gathered host facts against configuration policies, without modifying any host."""
