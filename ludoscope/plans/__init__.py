"""Build jobs, queries and reports over the game data."""
