"""Reading the stage and writing tables."""
