"""Default sizes and thresholds for the analysis."""

VOCABULARY_SIZE = 50_000
NUM_CONCEPTS = 500

# Length of every ranked list, and the number of concepts shown in reports.
TOP_N = 10
NUM_REPORTED_CONCEPTS = 10

# Minimum number of code points per term, and minimum number of terms per document.
MIN_TERM_LENGTH = 3
MIN_DOCUMENT_TERMS = 2

# Relative tolerance below which a singular value or embedding norm is treated as rounding error.
ZERO_TOLERANCE = 1e-6
