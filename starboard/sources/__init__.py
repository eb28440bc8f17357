"""Table readers with declared schemas and versioned table storage."""
