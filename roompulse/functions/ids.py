"""Room ids, content fingerprints and folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_SPACE = 2**32


def to_unsigned_id(id_col: str) -> Column:
    """Reinterpret an id stored in a signed 32-bit field as unsigned."""
    return F.when(F.col(id_col) < 0, F.col(id_col) + ID_SPACE).otherwise(F.col(id_col))


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a set of distinct rows into an order-independent 128-bit fingerprint.

    It supports map-side aggregation, so sets can be compared without collecting their rows.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2))
    return F.concat_ws("-", *map(F.hex, hashes))


def safe_folder_name(text_col: str) -> Column:
    """Build a unique ASCII folder name for any value, even if empty, very long or with slashes.

    Non-ASCII letters are URL-encoded, with `~` for `%`, since not every file system supports them.
    The digest also distinguishes names that differ only in case, spacing or Unicode form.
    """
    encoded = F.url_encode(F.regexp_replace(text_col, r"[^\p{L}\p{N}]+", "_"))
    slug = F.substring(F.translate(encoded, "%", "~"), 1, 108)
    return F.concat_ws("-", slug, F.substring(F.sha2(text_col, 256), 1, 16))
