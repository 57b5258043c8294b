"""Labour statistics and recession signals."""
