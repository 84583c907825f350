"""Jobs and reports.  ``jobs`` holds the five batch jobs with explicit paths; the
other modules hold reports that take a session and the folder of tables."""
