"""Market analyses and models on top of the warehouse tables."""
