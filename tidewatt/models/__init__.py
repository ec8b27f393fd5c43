"""Model fitting.

Per-series models are fitted in one task each and stored as one row per series. Global models are trained on distributed
data from all series: trees with MLlib, and neural networks by parameter averaging across partitions.
"""
