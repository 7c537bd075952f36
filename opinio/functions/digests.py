"""Row digests and the seeded hash order used for reproducible sampling."""

from __future__ import annotations

from pyspark.sql import functions as F

from opinio.functions.text import col_


def row_fingerprint(cols) -> F.Column:
    """SHA-256 of the row's JSON.

    Null fields are omitted from the JSON while present fields carry their
    names, so a null differs from '' and from 'null', and a value moved to
    another column changes the digest.
    """
    return F.sha2(F.to_json(F.struct(*[col_(c) for c in cols])), 256)


def seeded_hash(id_col, seed: int = 42, prefix=None) -> F.Column:
    """Lowercase hex MD5 of '<seed>:<id>' (or '<seed>:<prefix>:<id>')."""
    parts = [F.lit(f"{seed}:")]
    if prefix is not None:
        parts += [col_(prefix).cast("string"), F.lit(":")]
    parts.append(col_(id_col).cast("string"))
    return F.md5(F.concat(*parts))
