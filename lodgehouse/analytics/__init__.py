"""Reports over current and historical records."""
