"""Demographic analyses of assault victims."""
