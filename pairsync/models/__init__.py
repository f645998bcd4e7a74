"""Models trained on past decisions to flag suggestions and matches for review."""
