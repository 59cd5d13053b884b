"""Cost, reliability and answer analysis of the service call log."""
