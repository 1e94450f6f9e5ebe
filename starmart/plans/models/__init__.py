"""Models trained and applied with Spark ML over the warehouse tables."""
