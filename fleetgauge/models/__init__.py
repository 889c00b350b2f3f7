"""Statistical models fitted to the records: profiles, regressions and forecasts."""
