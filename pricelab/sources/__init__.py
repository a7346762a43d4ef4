"""Readers and loaders: raw feed, history files, dividends, index levels, instruments."""
