"""Document fingerprints by winnowing.

Every run of ``GRAM_WORDS`` words is hashed, and of each ``WINDOW_GRAMS`` hashes in
a row the smallest is chosen, the rightmost of equal ones, with its position.
Whatever two texts share over ``GRAM_WORDS + WINDOW_GRAMS - 1`` words in a row
leaves at least one common hash in both fingerprints, at places that tell where.

Words are what stands between spaces and line ends; signs of scripts written
without spaces count as words. A text with fewer words than a run is one run, and
one with fewer runs than a window is one window. Null and empty texts have an
empty fingerprint; two empty ones are fully alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW_GRAMS = 8  # a power of two
# Thai to Myanmar, Khmer, kana and Han.
UNSPACED = r"([\x{0e00}-\x{0eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3040}-\x{30ff}\x{3400}-\x{9fff}])"
LAST_PLACE = (1 << 31) - 1  # no array is longer


def with_marks(rows: DataFrame, text: str, marks: str) -> DataFrame:
    """``rows`` with the fingerprint of column ``text``: longs of 32 bits of hash above 31 bits that fall with the position.

    So the least long of a window has the smallest hash, and of equal hashes the
    last. Steps that read a value more than once have it in a column, where Spark
    keeps it instead of working it out again.
    """
    value = F.coalesce(text, F.lit(""))
    spaced = F.when(value.rlike(UNSPACED), F.regexp_replace(value, UNSPACED, " $1 ")).otherwise(value)
    words = F.filter(F.split(F.replace(spaced, F.lit("\n"), F.lit(" ")), " "), lambda w: w != "")
    grams = F.transform(F.slice(marks, 1, F.greatest(F.size(marks) - GRAM_WORDS + 1, F.lit(1))), lambda w, i: F.shiftleft(
        F.xxhash64(w, *[F.get(marks, i + k) for k in range(1, GRAM_WORDS)]).bitwiseAND(F.lit(0xFFFFFFFF)), 31) + (F.lit(LAST_PLACE) - i))
    rows = rows.withColumn(marks, words).withColumn(marks, grams)
    width = 1
    while width < WINDOW_GRAMS:  # windows double in width; at the end of the text they hold what is left
        following = F.slice(marks, width + 1, F.size(marks))
        rows = rows.withColumn(marks, F.zip_with(marks, following, lambda a, b: F.least(a, b)))
        width *= 2
    full = F.greatest(F.size(marks) - WINDOW_GRAMS + 1, F.least(F.size(marks), F.lit(1)))
    return rows.withColumn(marks, F.array_distinct(F.slice(marks, 1, full)))


def positions(marks: str) -> Column:
    """Word positions of the marks."""
    return F.transform(marks, lambda m: (F.lit(LAST_PLACE) - m.bitwiseAND(F.lit(LAST_PLACE))).cast("int"))


def hashes(marks: str) -> Column:
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, 31)))


def fingerprint(marks: str) -> Column:
    """The chosen hashes in order, as eight hex digits each."""
    return F.array_join(F.transform(marks, lambda m: F.lower(F.lpad(F.hex(F.shiftright(m, 31)), 8, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """Common hashes as a share of both fingerprints, from 0 to 1: about the share of text in common."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).otherwise(2 * F.size(F.array_intersect(a, b)) / both)


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how alike ``text`` is to ``edited`` and to ``other``.

    ``rows`` has doc_id, text, edited and other; ``other`` is any text to compare with.
    """
    marked = rows.select("doc_id", "text", "edited", "other")
    for text in ("text", "edited", "other"):
        marked = with_marks(marked, text, f"{text}_marks")
    return marked.withColumns({f"{t}_hashes": hashes(f"{t}_marks") for t in ("text", "edited", "other")}).select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        fingerprint("text_marks").alias("fingerprint"), fingerprint("edited_marks").alias("edited_fingerprint"),
        likeness("text_hashes", "edited_hashes").alias("near_edited"),
        likeness("text_hashes", "other_hashes").alias("near_next"))
