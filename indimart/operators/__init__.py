"""DataFrame-to-DataFrame operators of the reshape, load and report stages."""
