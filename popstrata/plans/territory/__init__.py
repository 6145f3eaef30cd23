"""Jobs for territory hierarchies, control totals and boundary changes."""
