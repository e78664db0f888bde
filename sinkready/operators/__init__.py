"""DataFrame operations, from the core conversion to end-to-end loads."""
