"""Analyses of the case lifecycle after filing."""
