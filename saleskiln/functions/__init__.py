"""Column functions: strict text parsing, code normalisation, bands and keys."""
