"""Point-in-time features: one row per subscriber, as of a cutoff date."""
