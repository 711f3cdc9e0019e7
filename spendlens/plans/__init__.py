"""Whole jobs composed from the operators: the load, the detection run, and named queries."""
