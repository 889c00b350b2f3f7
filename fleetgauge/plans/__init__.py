"""DataFrame utilities that distribute ordering, timeline, join and graph operations across tasks."""
