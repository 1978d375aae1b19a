"""Jobs that span multiple warehouse tables."""
