"""Machine inventory: listings, raw API responses and change history."""
