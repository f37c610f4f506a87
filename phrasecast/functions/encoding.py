"""Text encodings used by the serving store and its clients."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE64_PATTERN = r"\A[A-Za-z0-9+/]*={0,2}\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def probability_text(probability: Column) -> Column:
    """Format a probability as the shortest round-trip decimal: ``1.0``, ``0.25`` or ``1.0E-4``.

    Java before version 19 prints extra digits for small powers of two, so very small values are
    first tried rounded to 15 and 16 significant digits.
    """
    text = probability.cast("string")
    mantissa = F.substring_index(text, "E", 1).cast("decimal(20,18)")
    exponent = F.substring_index(text, "E", -1)

    def format_if_round_trips(rounded_mantissa: Column) -> Column:
        digits = F.regexp_replace(rounded_mantissa.cast("string"), r"(?<=\d)0+$", "")
        candidate = F.concat_ws("E", digits, exponent)
        return F.when(candidate.try_cast("double") == probability, candidate)

    rounded_mantissas = [
        F.bround(mantissa, 14),
        F.bround(mantissa, 15),
        F.ceil(mantissa, 15),
    ]
    is_tiny = (probability > 0) & (probability < 1e-7)
    return F.when(
        is_tiny, F.coalesce(*map(format_if_round_trips, rounded_mantissas), text)
    ).otherwise(text)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent, returning null for invalid input."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_base64(text: Column) -> Column:
    """Encode UTF-8 text as padded base64, removing the line breaks that Spark inserts."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))


def from_base64(encoded: Column) -> Column:
    """Decode padded base64 to text, returning null for invalid base64 or invalid UTF-8."""
    is_well_formed = encoded.rlike(BASE64_PATTERN) & (F.length(encoded) % 4 == 0)
    decoded = F.try_to_binary(encoded, F.lit("base64")).cast("string")
    return F.when(is_well_formed, F.try_validate_utf8(decoded))


def build_reply_entry(
    label: Column, probability: Column, display_value: Column
) -> Column:
    """Build the struct for one suggested word.

    ``probability`` determines the sort order; ``display_value`` is the value sent to the client.
    """
    sort_key = (0.0 - probability).alias("order")
    return F.struct(sort_key, label.alias("label"), display_value.alias("probability"))


def build_reply_json(entries: Column) -> Column:
    """Serialize entries as the JSON autocomplete response, sorted by descending probability."""
    return F.to_json(
        F.transform(F.sort_array(entries), lambda entry: entry.dropFields("order"))
    )
