"""Input readers with explicit schemas, and atomic writers that never leave a partial table when interrupted."""
