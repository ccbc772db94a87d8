"""Learned models over the monthly group panel."""
