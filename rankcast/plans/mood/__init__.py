"""Jobs that process phone sensor logs, from raw readings to per-person mood forecasts."""
