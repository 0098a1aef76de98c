"""Jobs that load, clean and extract the input tables."""
