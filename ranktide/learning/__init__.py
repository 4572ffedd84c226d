"""Models trained on and applied to the ranking history using Spark."""
