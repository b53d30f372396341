"""Sources and sinks: declared schemas for the ten input tables, and table
writers that replace a previous run's output."""
