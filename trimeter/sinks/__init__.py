"""Output sinks: tables with atomic commits, and short text reports."""
