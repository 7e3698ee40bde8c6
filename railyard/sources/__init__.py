"""Sources and sinks: raw input tables, the versioned table store and file
calendars."""
