"""Match equivalent job titles so they can share one seniority lookup."""
