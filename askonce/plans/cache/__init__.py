"""Jobs that maintain the cache and report on its contents and savings."""
