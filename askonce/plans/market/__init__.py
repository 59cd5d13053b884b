"""Job market analytics on adverts, employers and demand, built from labelled postings."""
