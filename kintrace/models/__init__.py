"""Models for planning field work: visit prioritisation, worker supervision and staffing forecasts."""
