"""Jobs that load, validate, append to, merge into and export the stored tables."""
