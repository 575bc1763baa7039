"""Sources, sinks and storage for records and job state."""
