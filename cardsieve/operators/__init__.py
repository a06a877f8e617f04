"""DataFrame-to-DataFrame transformations. None of them reads or modifies a stored table."""
