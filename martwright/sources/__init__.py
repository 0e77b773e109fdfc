"""Raw input schemas, file readers and writers, and versioned table storage."""
