"""Column expressions for message bodies. Each takes the name of a binary column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LITERAL_KEY_BYTES = 96


def body_size(body_col: str = "body") -> Column:
    """Return the length in bytes, or 0 for a null body."""
    return F.expr(f"coalesce(length({body_col}), 0)")


def first_byte(body_col: str = "body") -> Column:
    """Return the first byte as an integer from 0 to 255, or null for a null or empty body."""
    byte_expr = f"ascii(decode(substr({body_col}, 1, 1), 'ISO-8859-1'))"
    return F.expr(f"if(length({body_col}) > 0, {byte_expr}, null)")


def body_key(body_col: str = "body") -> Column:
    """Return a compact key that identifies a body, to avoid shuffling large payloads.

    Short bodies are keyed by their bytes and long ones by their SHA-256. Null bodies share one key.
    """
    return F.expr(f"""CASE WHEN {body_col} IS NULL THEN X'00'
                 WHEN length({body_col}) <= {MAX_LITERAL_KEY_BYTES} THEN concat(X'01', {body_col})
                 ELSE concat(X'02', unhex(sha2({body_col}, 256))) END""")
