"""Sinks: delimited report files, text reports and catalog tables."""
