"""DataFrame-to-DataFrame operators of the load."""
