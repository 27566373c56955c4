"""Column-level helpers: sentinel cells, list splitting, flags, year parsing, text keys."""
