"""Fleet cost reporting and what-if analysis for reservations, regions and price changes."""
