"""Composed jobs: the dialer outputs, rosters, catalogue views and loads."""
