"""Build, refresh and report on the stored star schema."""
