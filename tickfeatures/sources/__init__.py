"""Readers that turn stored tables into frames and ticks."""
