"""Column masking applied before anything is staged.

Redaction, salted hashing and partial masking are per-row expressions.
Tokenization keeps a vault table of (raw_value, token): new distinct values
get fresh random tokens appended to the vault, and the data is joined back to
the vault, so a value keeps its token across runs and only the vault can
reverse it. Null stays null everywhere; empty text is a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.functions.text import REDACTED

REDACTED_TEXT = REDACTED
TOKEN_PREFIX = "tok_"
VAULT_SCHEMA_STRUCT = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("token", T.StringType()),
    ]
)


def redact(col: Column) -> Column:
    return F.when(col.isNotNull(), F.lit(REDACTED))


def salted_hash(col: Column, salt: str) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of salt followed by the
    value, exactly as stored. Equal inputs give equal digests, so joins on
    hashed columns match joins on raw ones."""
    return F.when(col.isNotNull(), F.sha2(F.concat(F.lit(salt), col), 256))


def partial(col: Column, keep: int = 4) -> Column:
    """All but the last ``keep`` characters become '*'; values of ``keep``
    or fewer characters become all '*'; empty stays empty."""
    n = F.char_length(col)
    return (
        F.when(n > keep, F.concat(F.repeat(F.lit("*"), n - keep), F.right(col, F.lit(keep))))
        .otherwise(F.repeat(F.lit("*"), n))
    )


def apply_masks(df: DataFrame, redact_cols: Sequence[str] = (), hash_cols: Sequence[str] = (), partial_cols: Sequence[str] = (),
                salt: str = "", keep: int = 4) -> DataFrame:
    """Redact, hash and partially mask the named columns in one projection."""
    changes = {c: redact(F.col(c)) for c in redact_cols}
    changes.update({c: salted_hash(F.col(c), salt) for c in hash_cols})
    changes.update({c: partial(F.col(c), keep) for c in partial_cols})
    return df.withColumns(changes)


def keyed_token(value: Column, column: str, key: str) -> Column:
    """The token of a value: a digest that only holders of ``key`` can compute."""
    inner = F.sha2(F.concat_ws("\n", F.lit(key), F.lit(column), value), 256)
    return F.concat(F.lit(TOKEN_PREFIX), F.substring(F.sha2(F.concat(F.lit(key), inner), 256), 1, 32))


def extend_vault(df: DataFrame, column: str, vault: DataFrame, key: str) -> DataFrame:
    """New vault rows for the column's distinct non-null values that have no
    token yet. A new token depends on the value and the secret key alone, so
    that two loads at once give a value the same one."""
    known = vault.filter(F.col("column_name") == column).select("raw_value")
    fresh = (
        df.select(F.col(column).alias("raw_value"))
        .filter(F.col("raw_value").isNotNull())
        .distinct()
        .join(known, "raw_value", "left_anti")
    )
    return fresh.select(
        F.lit(column).alias("column_name"),
        "raw_value",
        keyed_token(F.col("raw_value"), column, key).alias("token"),
    )


def tokenize(df: DataFrame, column: str, vault: DataFrame) -> DataFrame:
    """Replace the column by its vault token (the vault must already hold
    every value); column order is kept."""
    # Two loads at once may both have added a value, with one token.
    known = vault.filter(F.col("column_name") == column).groupBy(F.col("raw_value").alias("__raw"))
    tokens = known.agg(F.min("token").alias("__token"))
    joined = df.join(tokens, df[column] == tokens["__raw"], "left")
    return joined.select(*[F.col("__token").alias(c) if c == column else F.col(c) for c in df.columns])


MASK_POLICIES = ("redact", "hash", "partial", "tokenize")


def declared_masks(columns: DataFrame, object_id: str) -> dict[str, list[str]]:
    """Mask policy -> bronze column names declared for one object (a few
    catalog rows). Policy names are trimmed and case-folded; 'none' and
    empty mean no mask. Unknown policies are returned under their own name
    so the caller can refuse to load unmasked data."""
    from voltlake.functions.text import blank_to_null, normalize_name, strip_ws

    rows = (
        columns.filter((F.col("object_id") == object_id) & (F.col("origin") == "declared"))
        .select(
            F.lower(strip_ws(F.col("mask_policy"))).alias("policy"),
            F.coalesce(blank_to_null(F.col("target_column_name")), normalize_name(F.col("source_column_name"))).alias("name"),
        )
        .filter(F.col("policy").isNotNull() & ~F.col("policy").isin("", "none"))
        .distinct()
        .collect()
    )
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["policy"], []).append(r["name"])
    return out
