"""Analyses implemented as DataFrame transformations.

Parameters are named after three common input datasets:

``deliveries``
    Raw rows as received from the feeds. These can be arbitrarily skewed towards one asset or one
    (asset, date) key.
``bars``
    One row per asset and date, from :func:`pricepanel.operators.cleaning.current_bars`.
``returns``
    Bars with ``prev_close`` and ``daily_change_pct``, from
    :func:`pricepanel.operators.features.with_returns`.

Bars are deduplicated, so each asset has at most one row per calendar day regardless of how many
feeds deliver it. This bound makes it safe to partition a window by asset, to broadcast the
benchmark's series, and to compute running totals over a daily table in a single partition.
"""
