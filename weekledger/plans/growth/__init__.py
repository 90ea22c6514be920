"""Year-over-year growth analyses."""
