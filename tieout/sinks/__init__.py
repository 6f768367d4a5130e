"""Output sinks: stored tables and text reports."""
