"""Jobs that keep the stored facts, aggregates and dimensions up to date."""
