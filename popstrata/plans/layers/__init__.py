"""Medallion layers: raw Bronze, typed Silver, the quality gate, and the published Gold tables."""
