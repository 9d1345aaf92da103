"""Generic DataFrame operators used by the marketplace jobs."""
