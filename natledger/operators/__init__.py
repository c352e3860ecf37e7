"""Pure DataFrame transformations. None of them reads the system clock or a stored table."""
