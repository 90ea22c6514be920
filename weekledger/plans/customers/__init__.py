"""Customer- and campaign-level time series, rankings and groupings."""
