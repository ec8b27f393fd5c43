"""Least-squares and spline jobs: basis expansions, lightweight models and significance tests."""
