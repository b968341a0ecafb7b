"""Find strings within edit distance 1 without comparing all pairs that share a blocking key.

Two strings are one edit apart exactly when they match before and after one character of the longer
string. Each distinct string (a *spelling*) therefore gets a *signature* for every position where a
wildcard can replace a character or be inserted: ``Ann`` and ``Anne`` share the signature ``Ann_``.
Only spellings that share a signature are compared, so the cost scales with the number of matches
rather than the block size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from dimweave.functions.columns import quote, quoted
from dimweave.operators.skew import salted_join, tiled_join
from dimweave.runtime import cut_lineage

# Characters per segment. Text outside a segment is hashed once for all wildcards within it.
SEGMENT_LENGTH = 128


def pairs_within_one_edit(
    df: DataFrame, id_col: str, text_col: str, block: Sequence[str]
) -> DataFrame:
    """Find row pairs that match on ``block`` and are at most one edit apart in ``text_col``.

    Returns ``(left_id, right_id, edit_distance)``. ``id_col`` identifies a row, and the smaller id
    is on the left. An edit inserts, deletes or substitutes one code point. Each pair is verified
    against the actual strings, so hash collisions do not affect the result.
    """
    records = cut_lineage(
        df.filter(f"{quote(text_col)} IS NOT NULL").select(
            col(quote(id_col)).alias("id"),
            col(quote(text_col)).alias("text"),
            struct(*quoted(block)).alias("block"),
            xxhash64(*quoted([*block, text_col])).alias("spelling"),
        )
    )
    spellings = cut_lineage(records.groupBy("spelling", "block", "text").count())
    exact_matches = spellings.filter("count > 1").selectExpr(
        "spelling", "spelling AS partner"
    )
    candidate_pairs = find_candidate_pairs(spellings).union(exact_matches).distinct()

    left = cut_lineage(salted_join(records, candidate_pairs, ["spelling"], "inner"))
    right = records.selectExpr(
        "spelling AS partner", "struct(id, text, block) AS other"
    )
    return (
        tiled_join(left, right, "partner")
        .filter("block = other.block AND (spelling != partner OR id < other.id)")
        .selectExpr(
            "least(id, other.id) AS left_id",
            "greatest(id, other.id) AS right_id",
            "levenshtein(text, other.text, 1) AS edit_distance",
        )
        .filter("edit_distance >= 0")
    )


def find_candidate_pairs(spellings: DataFrame) -> DataFrame:
    """Return ``(spelling, partner)``, smaller first, for each signature two spellings share."""
    substitutions = _wildcard_signatures(spellings, added=0)
    all_signatures = substitutions.union(_wildcard_signatures(spellings, added=1)).toDF(
        "partner", "signature"
    )
    matches = tiled_join(substitutions, all_signatures, "signature").filter(
        "spelling != partner"
    )
    return matches.selectExpr(
        "least(spelling, partner) AS spelling", "greatest(spelling, partner) AS partner"
    )


def _wildcard_signatures(spellings: DataFrame, added: int) -> DataFrame:
    """Hash the text around each wildcard. ``added`` is 0 for substitution and 1 for insertion."""
    segments = (
        spellings.selectExpr("*", f"length(text) + {added} AS size")
        .filter("size > 0")
        .selectExpr("*", f"explode(sequence(0, size - 1, {SEGMENT_LENGTH})) AS start")
        .selectExpr(
            "spelling",
            f"least(size - start, {SEGMENT_LENGTH}) AS width",
            f"substr(text, start + 1, width - {added}) AS inside",
            "xxhash64(block, size, left(text, start), right(text, size - start - width)) AS around",
        )
    )
    return segments.selectExpr("*", "explode(sequence(1, width)) AS blank").selectExpr(
        "spelling",
        "xxhash64(around, left(inside, blank - 1), right(inside, width - blank)) AS signature",
    )
