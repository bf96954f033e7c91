"""Audits and analyses of feeds, games, openings and players."""
