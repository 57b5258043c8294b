"""Government bond yields."""
