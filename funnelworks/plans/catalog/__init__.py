"""The movie catalog, built from title lists and their ingested lookup responses."""
