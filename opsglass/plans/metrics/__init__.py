"""Scraped metrics: samples, target liveness, rates, quantiles, summaries and anomalies."""
