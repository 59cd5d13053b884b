"""Plan and send service lookup requests."""
