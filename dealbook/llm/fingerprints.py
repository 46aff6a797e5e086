"""Document fingerprints that stay comparable between texts of very unequal length.

A fingerprint keeps every hash of a text's word shingles that lies below a
fixed fraction of the hash range. The same shingle is thus kept or left out in
every text, so fingerprints can be merged, and the share of a short text that
a long one contains is estimated as well as the likeness of equal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One shingle hash in so many is kept.
SCALE = 4
SHINGLE_WORDS = 5
WORD_BREAK = r"[\x20\x09-\x0D]+"


def with_fingerprint(docs: DataFrame, text: str, name: str, scale: int = SCALE,
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the column ``name``: the sorted kept hashes of the column ``text``.

    Words are runs of characters other than ASCII white space. A text of fewer
    than ``words`` words is one shingle; one without words, or null, has none.
    A text none of whose hashes lies in the kept fraction keeps its least one,
    so that only texts without words have an empty fingerprint.
    """
    split = F.filter(F.split(F.coalesce(docs[text], F.lit("")), WORD_BREAK), lambda w: w != "")
    hashed = docs.withColumn("_words", F.transform(split, lambda w: F.xxhash64(w)))
    later = [f"get(_words, i + {k})" for k in range(1, words)]
    # the first shingle is complete or the whole text; others need all their words
    shingles = F.expr(f"transform(_words, (w, i) -> if(i = 0 or {later[-1]} is not null, "
                      f"xxhash64(w, {', '.join(later)}), null))")
    hashed = hashed.withColumn("_shingles", shingles)
    limit = -(1 << 63) + (1 << 64) // scale
    kept = F.sort_array(F.array_distinct(F.filter("_shingles", lambda h: h < limit)))
    hashed = hashed.withColumn(name, kept)
    least = F.array_compact(F.array(F.array_min("_shingles")))
    return hashed.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(least)).drop("_words", "_shingles")


def merged(one: Column, other: Column, scale: int = SCALE) -> Column:
    """The fingerprint of two texts' shingles together, from their fingerprints."""
    both = F.sort_array(F.array_union(one, other))
    kept = F.filter(both, lambda h: h < -(1 << 63) + (1 << 64) // scale)
    return F.when(F.size(kept) > 0, kept).otherwise(F.slice(both, 1, 1))


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of common shingles among those of either text, 0 to 1; 1 for two empty ones."""
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / F.greatest(union, F.lit(1)))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too, 0 to 1; 1 if ``part`` has none."""
    return F.when(F.size(part) == 0, 1.0).otherwise(
        F.size(F.array_intersect(part, whole)) / F.greatest(F.size(part), F.lit(1)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), " ")
