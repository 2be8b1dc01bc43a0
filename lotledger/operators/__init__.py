"""Core accounting logic, implemented as DataFrame transformations."""
