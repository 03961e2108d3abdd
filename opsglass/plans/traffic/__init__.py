"""API traffic: request ingestion and export, error alerts, availability SLOs and dashboards."""
