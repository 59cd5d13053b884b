"""Models trained on existing service responses and historical traffic."""
