"""Standing parameters of the business reports."""

# The milestone report looks at the third quarter of 2020; the end is a
# bare date, so it means midnight at the start of 30 September.
QUARTER_START = "2020-07-01 00:00:00"
QUARTER_END = "2020-09-30 00:00:00"
TOP_INSTRUCTORS = 5
MILESTONE_LESSON = 50

# French legal forms of instructors' businesses.
ALL_PARTNERSHIP_TYPES = ["SAS", "SARL", "EURL", "SASU", "ME", "EI", "EIRL"]

# What a report request falls back to when it cannot be used as typed.
DEFAULT_TYPES = ["SARL", "SAS", "ME"]
DEFAULT_START = "2020-05-01 00:00:00"
DEFAULT_END = "2020-05-05 00:00:00"

# Period of the lookup-based department reports.
LOOKUP_START = "2020-01-01 00:00:00"
LOOKUP_END = "2021-12-27 00:00:00"
