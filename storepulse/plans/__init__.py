"""End-to-end jobs. Every function takes a session and paths."""
