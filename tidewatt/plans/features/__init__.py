"""Jobs that build model feature tables from raw daily data."""
