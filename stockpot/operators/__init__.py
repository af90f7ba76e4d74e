"""DataFrame transformations shared across jobs.

All are skew-tolerant: work stays distributed even when a single key accounts for a large share of the rows.
"""
