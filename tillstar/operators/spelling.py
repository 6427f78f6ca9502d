"""Fuzzy matching of strings within edit distance 1, without pairwise comparisons.

A match key represents a string with a wildcard that replaces one character or is inserted between
two. Two strings share a key exactly when the prefix and suffix around a wildcard match. Each side
is encoded as the XOR of its character hashes, which depend on the offset from that end of the
string (Zobrist hashing). All keys are thus computed in one pass and have 128 bits at any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_SEEDS = (1, 2)


def one_edit_keys(df: DataFrame, id_col: str, text_col: str, within: str) -> DataFrame:
    """Return a ``key`` per id and wildcard position. Rows that differ in ``within`` never match."""
    # Append an empty character to represent the wildcard position at the end of the string.
    chars_df = (
        df.selectExpr(
            id_col, within, f"array_append(split({text_col}, ''), '') AS letters"
        )
        .repartition(id_col)
        .selectExpr("*", "size(letters) AS size")
        .selectExpr(id_col, within, "size", "posexplode(letters) AS (place, letter)")
    )
    window_sql = (
        f"PARTITION BY {id_col} ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )

    def build_key_expr(suffix_starts_after: str) -> str:
        hashes = []
        for seed in _SEEDS:
            forward_hash = f"bit_xor(xxhash64({seed}, letter, place))"
            backward_hash = f"bit_xor(xxhash64({seed}, letter, size - place))"
            prefix_hash = f"coalesce({forward_hash} OVER ({window_sql} 1 PRECEDING), 0)"
            full_hash = f"{backward_hash} OVER ({window_sql} UNBOUNDED FOLLOWING)"
            skipped_hash = f"coalesce({backward_hash} OVER ({window_sql} {suffix_starts_after}), 0)"
            hashes.append(
                f"xxhash64({seed}, {within}, {prefix_hash}, {full_hash} ^ {skipped_hash})"
            )
        return f"struct({', '.join(hashes)})"

    insertion_key = build_key_expr("1 PRECEDING")
    substitution_key = build_key_expr("CURRENT ROW")
    return chars_df.selectExpr(
        id_col, "letter", f"array({insertion_key}, {substitution_key}) AS keys"
    ).selectExpr(id_col, "explode(slice(keys, 1, if(letter = '', 1, 2))) AS key")
