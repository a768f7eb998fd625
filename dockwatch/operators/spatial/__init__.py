"""Spatial operators for station proximity analysis."""
