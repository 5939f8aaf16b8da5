"""Reusable DataFrame operators.

* ``dedup``: one row per arrival number (repeated deliveries removed).
* ``windows``: tumbling and sliding windows, pane-based sliding counts,
  exact distinct counts per window.
* ``sessions``: gap sessions per key, split over time buckets.
* ``ranking``: top-N per group with a partial limit before the shuffle.
* ``rolling``: running aggregates and count windows per key, split over
  chunks of arrival order.
* ``transforms``: projections, filters, flat-maps, merges, redistribution.
* ``custom``: operators driven by user-supplied Columns or Python functions.
"""
