"""Standard warehouse reports: lists, lookups, searches and rankings."""

# Defaults for reports that take a skill pattern or a department.
EXAMPLE_SKILL_PATTERN = "qrx%"
EXAMPLE_DEPARTMENT = "75"
