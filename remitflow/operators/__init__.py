"""DataFrame-to-DataFrame operators. Each takes and returns DataFrames and
works the same on batch and (where stateless) streaming input."""
