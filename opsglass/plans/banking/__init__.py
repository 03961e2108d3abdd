"""Banking database analyses: failed transactions, slow API calls and customer impact."""
