"""The weekly business report, its sections and its multi-report variants."""
