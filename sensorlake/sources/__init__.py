"""Sources and sinks: the input tables, export files, the message topic and
the stored reading table."""
