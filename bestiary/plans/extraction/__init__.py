"""Jobs that extract the crawler's request logs into landing files and validate the crawls."""
