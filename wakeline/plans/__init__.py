"""Table and view definitions, including the equivalent view defined in SQL files."""
