"""Column expressions for timestamps, validity periods, change detection and text."""
