"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nullif, regexp_extract, trim

_DEVICE_PATTERN = r"^[^(]*\(([^;)]*)[;)]"


def fold(column: str) -> Column:
    """Normalize text for comparison: apply Unicode NFC, trim spaces and convert to lowercase.

    Spark has no built-in NFC function, so its bundled ICU library is called for non-ASCII text.
    """
    nfc_sql = f"reflect('com.ibm.icu.text.Normalizer', 'compose', {column}, false)"
    is_ascii = f"octet_length({column}) <=> length({column})"
    return expr(f"lower(trim(if({is_ascii}, {column}, {nfc_sql})))")


def extract_device(user_agent: str) -> Column:
    """Extract the device from a user agent like ``App/1.2 (Device; System)``, or 'unknown'."""
    device = trim(regexp_extract(user_agent, _DEVICE_PATTERN, 1))
    return coalesce(nullif(device, lit("")), lit("unknown"))
