"""Host health analyses: metric status checks, the shift check, outages, current state and capacity."""
