"""Tests for the library. All log lines, model responses and corrupt files in them are synthetic."""
