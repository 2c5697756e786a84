"""Reading and writing the fleet tables."""
