"""Whole jobs composed from the operators, each taking a session and a tables folder."""
