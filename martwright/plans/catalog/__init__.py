"""Product catalog jobs that insert, query, update and restructure schemaless JSON documents."""
