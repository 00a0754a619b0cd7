"""Sources: landing files and lines, delimited exports, relational tables."""
