"""Generic DataFrame operators with no hospital-specific logic."""
