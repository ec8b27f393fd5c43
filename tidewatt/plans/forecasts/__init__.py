"""Jobs that fit, tune and run the base forecasting models."""
