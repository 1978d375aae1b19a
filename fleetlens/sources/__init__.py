"""Reading input tables, and writing and registering output tables."""
