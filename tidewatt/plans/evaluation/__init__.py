"""Jobs that evaluate forecasts and analyze their errors."""
