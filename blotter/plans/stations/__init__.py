"""Analyses of station locations relative to incidents."""
