"""Case closure reports by area."""
