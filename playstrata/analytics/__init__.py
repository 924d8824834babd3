"""Reports on games and players beyond the three standard gold tables."""
