"""The sales model: feed specs, layer builders, refresh, merges and reports."""
