"""Generic DataFrame operators with no logic specific to job postings."""
