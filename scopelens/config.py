"""Defaults shared by the jobs. Every value here is also a parameter."""

from __future__ import annotations

# Site the directory crawl walks; relative links are resolved against it.
SITE_BASE = "https://www.filingatlas.example"

# Seed page template: sector slug and 1-based listing page number.
SEED_TEMPLATE = "{base}/company-directory/sector/{slug}?page={page}"

# A company page is linked with this case-sensitive path marker.
COMPANY_MARKER = "/Company/"

# A report link ends with this suffix or contains this marker (lower-cased),
# and names one of these years.
REPORT_SUFFIX = ".pdf"
REPORT_MARKER = "annual-report"
REPORT_YEARS = tuple(range(2020, 2026))

# Minimum number of links / text files a run expects.
MIN_FILES = 50

# Excerpt anchor keywords, in priority order.
ANCHOR_KEYWORDS = ("scope", "emissions", "sustainability", "environmental", "climate")
EXCERPT_WINDOW = 500
EXCERPT_CAP = 1000

# Phrases behind the six disclosure keyword flags (substring matches on the
# lower-cased excerpt).
KEYWORD_LEXICON = {
    "scope1": ("scope 1", "scope i", "ghg scope 1"),
    "scope2": ("scope 2", "scope ii", "ghg scope 2"),
    "scope3": ("scope 3", "scope iii", "ghg scope 3"),
    "reporting": ("reported", "disclosed", "disclosure", "report", "emissions inventory",
                  "calculated", "measured"),
    "environmental": ("sustainability", "carbon footprint", "environmental impact",
                      "climate strategy"),
    "future": ("plan to", "intend to", "will", "future", "aim to"),
}

# Balanced dataset: at most this many rows per label.
CLASS_CAP = 168

# Text features.
VOCABULARY_SIZE = 600
MIN_TOKEN_CHARS = 2

# English stop words removed before bigrams are formed (Spark ML's default
# English list, in its own order).
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)
