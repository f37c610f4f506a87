"""Default parameters and parameter validation shared by all jobs."""

MAX_WORDS = 5
"""Maximum length of a counted phrase, in words."""

MAX_CONTEXT_WORDS = MAX_WORDS - 1
"""Maximum length of the prefix used for prediction, in words."""

THRESHOLD = 2
"""A phrase is included in a model only if its count is strictly greater than this."""

WORDS_PER_PREFIX = 5
"""Number of next-word candidates a model keeps per prefix."""

TOP_PHRASES = 100
"""Number of phrases in a top-phrases report."""


def require_int(name: str, value: object, minimum: int | None = None) -> None:
    """Fail fast with ``ValueError`` if a parameter is not an integer or is below ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, not {value!r}")
    if minimum is not None and value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, not {value}")
