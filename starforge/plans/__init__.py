"""The warehouse layers, checks and reports, composed from the operators."""
