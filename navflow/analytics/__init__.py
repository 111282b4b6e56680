"""Reader behaviour reports built from the request log and the release archive."""
