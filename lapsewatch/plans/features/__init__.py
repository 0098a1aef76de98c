"""Jobs that build and save features."""
