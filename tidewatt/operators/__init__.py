"""DataFrame-to-DataFrame transformations.

A *panel* is a DataFrame with at most one row per ``series_id`` and ``obs_date``. The size of a series is bounded by the
date range, so operators can safely use windows partitioned by series. Groups of series, such as a grid area, have no
such bound, so they are only aggregated, or ranked with :mod:`tidewatt.operators.order_statistics`.
"""
