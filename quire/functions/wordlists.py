"""Fixed vocabularies and labels the analyses match against."""

# Time-related words, grouped into the three categories the reports use:
# eight times of day, four seasons and the twelve English month names.
TIMES_OF_DAY = ["morning", "afternoon", "evening", "night", "dawn", "dusk", "noon", "midnight"]
SEASONS = ["spring", "summer", "autumn", "winter"]
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

TIME_WORD_CATEGORIES = {
    "time_of_day": TIMES_OF_DAY,
    "season": SEASONS,
    "month": MONTHS,
}

TIME_WORDS = TIMES_OF_DAY + SEASONS + MONTHS

# "may" is also a modal verb, so the treemap leaves it out.
AMBIGUOUS_TIME_WORDS = ["may"]

# Poem length categories by declared line count: (inclusive upper bound, label).
# Poems above the last bound, or with no count, are "Very Long".
LENGTH_BUCKETS = [
    (4, "Very Short (1-4 lines)"),
    (14, "Short (5-14 lines)"),
    (30, "Medium (15-30 lines)"),
    (50, "Long (31-50 lines)"),
]
LONGEST_BUCKET = "Very Long (50+ lines)"

# Poems with this many declared lines or more are left out of the diversity analysis.
DIVERSITY_MAX_LINES = 5000
