"""Document fingerprints that add up: a homomorphic multiset hash.

Every paragraph is hashed to a wide vector of zeros and ones. A document's
fingerprint is the sum of its paragraphs' vectors, each part modulo a power of
two. So order doesn't matter, and a paragraph is put in or taken out by adding
or subtracting its own vector. Sums of independent vectors also keep their
angle: the cosine of two fingerprints estimates how many paragraphs two
documents share.

Paragraphs end at line breaks and after sentences, so a text of one line has
parts as well. Blank ones are kept apart: they count for equality, but not for
likeness, which they would outweigh. All functions are column expressions and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A paragraph ends at a line break, or at a blank after a full stop or the like.
PARAGRAPH_END = r"\n|(?<=[.!?]) "
#: A paragraph of these alone is blank.
BLANKS = " \t\r\f\v"

#: A word holds two parts of 31 bits, of which 30 count: a sum may carry into
#: the last, which is then cleared.
PART_BITS, PARTS = 31, 2
MODULUS = 1 << (PART_BITS - 1)
_ONES = sum(1 << (PART_BITS * k) for k in range(PARTS))
_COUNTING = _ONES * (MODULUS - 1)
#: Each seed gives one 64-bit hash of a paragraph, whose bits fill 31 words.
SEEDS = (101, 211)


def fingerprint(text: Column) -> Column:
    """The sum of the vectors of a text's paragraphs: their number, a sum for blank ones, then 62 words.

    A null text counts as empty, and an empty text as one blank paragraph.
    Texts with the same paragraphs in any order have equal fingerprints.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)
    full = F.filter(paragraphs, lambda p: F.trim(p, F.lit(BLANKS)) != "")
    blank = F.filter(paragraphs, lambda p: F.trim(p, F.lit(BLANKS)) == "")
    blanks = F.aggregate(blank, F.lit(0).cast("long"), lambda x, p: (x + F.xxhash64(p).bitwiseAND(F.lit(_COUNTING))).bitwiseAND(F.lit(_COUNTING)))
    shifts = F.array(*[F.lit(k) for k in range(PART_BITS)])
    zeros = F.array(*[F.lit(0).cast("long")] * PART_BITS)

    def total(seed: int) -> Column:
        def put_in(so_far: Column, own: Column) -> Column:
            return F.zip_with(so_far, shifts, lambda x, k: (x + F.call_function("shiftrightunsigned", own, k).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_COUNTING)))

        return F.aggregate(F.transform(full, lambda p: F.xxhash64(F.lit(seed), p)), zeros, put_in)

    return F.concat(F.array((F.size(full) % MODULUS).cast("long"), blanks), *[total(seed) for seed in SEEDS])


def add(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of ``a`` and ``b`` together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(_COUNTING)))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    lent = F.lit(_ONES * MODULUS)  # to every part, and cleared again
    return F.zip_with(a, b, lambda x, y: (x + lent - y).bitwiseAND(F.lit(_COUNTING)))


def as_text(vector: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.array_join(F.transform(vector, lambda word: F.lpad(F.lower(F.hex(word)), 16, "0")), "")


def angles(vector: Column) -> Column:
    """Each part of a fingerprint as its distance from what chance would give.

    A paragraph that isn't blank adds one or minus one to each. Right for up to
    500 million paragraphs, even if all are equal.
    """
    count = F.element_at(vector, 1)
    words = F.slice(vector, 3, PART_BITS * len(SEEDS))
    parts = F.flatten(F.transform(words, lambda w: F.array(*[F.shiftrightunsigned(w, PART_BITS * k).bitwiseAND(F.lit(MODULUS - 1)) for k in range(PARTS)])))
    return F.transform(parts, lambda x: (F.pmod(2 * x - count + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """About the share of paragraphs, blank ones aside, that two documents have in common, 0 to 1.

    Takes ``angles`` of both. Equal fingerprints give 1; the error is about 0.09.
    """

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    size = F.sqrt(product(a, a) * product(b, b))
    return F.when(a == b, F.lit(1.0)).when(size == 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), product(a, b) / size)))
