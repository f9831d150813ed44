"""Jobs that process the case report feed from the testing sites."""
