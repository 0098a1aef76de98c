"""Streaming features, extracts and scores that handle out-of-order and arbitrarily late data."""
