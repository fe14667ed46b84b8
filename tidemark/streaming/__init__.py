"""File-stream ingest: landed files picked up once each, restartably."""
