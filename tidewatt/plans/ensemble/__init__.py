"""Jobs that combine the forecasts of several models."""
