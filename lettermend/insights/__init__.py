"""Read-only monitoring, reports, audits and forecasts for the dead-letter queue and its jobs."""
