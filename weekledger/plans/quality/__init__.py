"""Data quality checks for the report's inputs."""
