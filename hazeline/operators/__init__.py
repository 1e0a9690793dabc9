"""DataFrame-to-DataFrame transformations. None of them reads a source or writes a table."""
