"""Finding license notices and license texts inside documents.

A text is covered by small overlapping windows, and a template is cut into pieces so short that
each, wherever it occurs, lies whole in one window. That gives the two a known least Jaccard
similarity however long the text and the template are, and from it follow the MinHash bands that
make them collide. Templates of which enough pieces collide are verified exactly.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from accessio.llm import shingles
from accessio.llm.corpus import broadcast_if_small, prepare_texts
from accessio.runtime.scratch import materialize

SHINGLE_WORDS = 3
# In shingles.
WINDOW, STRIDE = 8, 4
PIECE_SIZE = WINDOW - STRIDE + 1
# Hashes have 31 bits, so that the product of two cannot overflow.
HASH_BITS = 31
HASH_MASK = 2**HASH_BITS - 1


@dataclass(frozen=True)
class LshBands:
    """Bands under which a piece that keeps ``threshold`` of its shingles meets its window.

    A signature has ``count`` bands of two rows. A piece too small to collide in one of those with
    the given ``probability`` takes each row as a band.
    """

    threshold: float = 0.8
    probability: float = 0.999

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.probability < 1):
            raise ValueError(
                "the threshold and the probability must lie between 0 and 1"
            )

    @property
    def count(self) -> int:
        single_rows = max(
            self._needed(size, rows=1) for size in range(1, PIECE_SIZE + 1)
        )
        return max(self._needed(PIECE_SIZE, rows=2), math.ceil(single_rows / 2))

    def kept(self, size: int) -> int:
        return math.ceil(size * Fraction(str(self.threshold)))

    def least_similarity(self, size: int) -> float:
        """Of a piece with ``size`` distinct shingles and the window that it lies in."""
        return self.kept(size) / (WINDOW + size - self.kept(size))

    def rows(self, size: int) -> int:
        return 2 if self._needed(size, rows=2) <= self.count else 1

    def collision_probability(self, size: int) -> float:
        rows = self.rows(size)
        return 1 - (1 - self.least_similarity(size) ** rows) ** (2 * self.count // rows)

    @property
    def intact_share(self) -> float:
        """The least share of a matching template's pieces that themselves keep the threshold."""
        too_few = self.kept(PIECE_SIZE) - 1
        return (self.threshold * PIECE_SIZE - too_few) / (PIECE_SIZE - too_few)

    def _needed(self, size: int, rows: int) -> int:
        miss = 1 - self.least_similarity(size) ** rows
        return math.ceil(math.log(1 - self.probability) / math.log(miss))


def scan_licenses(
    docs: DataFrame, templates: DataFrame, bands: LshBands = LshBands()
) -> DataFrame:
    """Per ``doc_id``: its ``licenses`` by name, the best ``license`` and its ``containment``.

    ``templates`` has any number of wordings, as ``text``, for each ``license``. One matches a text
    that has ``bands.threshold`` of its three-word shingles; retrieval presumes that these stand
    together as a passage. Of equally good licenses the first by name is the best. A text without a
    match, also a null or empty one, has no licenses and nulls. A template of under three words or
    without a name matches nothing, and no rows give no rows. Documents' ids and further columns
    are treated as ``corpus`` describes.
    """
    texts = prepare_texts(docs)
    wordings = _prepare_templates(templates)
    index = _index_pieces(wordings, bands)
    keys = _with_lsh_keys(
        _build_windows(texts), bands, array(_band_key(), *_row_keys())
    )
    candidates = materialize(
        keys.select("doc_id", "key")
        .join(broadcast_if_small(index, index.count()), "key")
        .groupBy("doc_id", "passage", "needed")
        .agg(count_distinct("piece").alias("pieces"))
        .filter("pieces >= needed")
        .select("doc_id", "passage")
    )

    name = col("passage.license")
    matches = shingles.verify_containment(texts, candidates, wordings, bands.threshold)
    found = matches.groupBy("doc_id").agg(
        sort_array(collect_set(name)).alias("licenses"),
        min_by(name, struct(-col("containment"), name)).alias("license"),
        F.max("containment").alias("containment"),
    )
    scanned = texts.select("doc_id").join(found, "doc_id", "left")
    return scanned.withColumn("licenses", coalesce("licenses", array()))


def _prepare_templates(templates: DataFrame) -> DataFrame:
    named = templates.filter(col("license").isNotNull())
    distinct = named.select(
        "license", shingles.extract_words("text").alias("words")
    ).distinct()
    return materialize(
        distinct.filter(F.size("words") >= SHINGLE_WORDS).select(
            struct("license", xxhash64("words").alias("wording")).alias("passage"),
            lit(SHINGLE_WORDS).alias("width"),
            shingles.shingle_set(col("words"), SHINGLE_WORDS).alias("shingles"),
            shingles.shingle_hashes(col("words"), SHINGLE_WORDS).alias("hashes"),
        )
    )


def _index_pieces(wordings: DataFrame, bands: LshBands) -> DataFrame:
    """The band keys of each ``piece``. A candidate is ``needed`` to meet half the intact pieces."""
    size = F.size("hashes")
    needed = greatest(floor(floor(size / PIECE_SIZE) * bands.intact_share / 2), lit(1))
    starts = explode(sequence(lit(0), size - 1, lit(PIECE_SIZE))).alias("piece")
    # The last piece overlaps the one before it rather than be short.
    start = greatest(F.least(col("piece"), size - PIECE_SIZE), lit(0))
    hashes = transform(
        F.slice("hashes", start + 1, PIECE_SIZE), lambda h: h.bitwiseAND(HASH_MASK)
    )
    pieces = wordings.select("passage", needed.alias("needed"), "hashes", starts)
    paired_sizes = [size for size in range(1, PIECE_SIZE + 1) if bands.rows(size) == 2]
    is_paired = F.size(array_distinct("hashes")).isin(paired_sizes)
    keys = when(is_paired, array(_band_key())).otherwise(array(*_row_keys()))
    keyed = _with_lsh_keys(pieces.withColumn("hashes", hashes), bands, keys)
    return materialize(keyed.select("key", "passage", "piece", "needed"))


def _build_windows(texts: DataFrame) -> DataFrame:
    words, start = col("words"), col("start")
    starts = explode(shingles.shingle_starts(words, SHINGLE_WORDS, STRIDE)).alias(
        "start"
    )
    hashes = (
        shingles.shingle_hash(words, start + at, SHINGLE_WORDS) for at in range(WINDOW)
    )
    return (
        texts.select("doc_id", shingles.extract_words("text").alias("words"))
        .select("*", starts)
        .select(
            "doc_id", array(*(h.bitwiseAND(HASH_MASK) for h in hashes)).alias("hashes")
        )
    )


def _with_lsh_keys(sets: DataFrame, bands: LshBands, keys: Column) -> DataFrame:
    """A row for each band of the MinHash signature of ``hashes``, and each ``key`` of ``keys``."""
    numbers = random.Random(0)
    multipliers = (
        struct(
            *(
                lit(numbers.getrandbits(HASH_BITS) | 1).cast("long").alias(n)
                for n in "ab"
            )
        )
        for _ in range(bands.count)
    )
    # As the generator depends on the hashes, they are computed before it and not once per band.
    banded = sets.select("*", inline(when(F.size("hashes") > 0, array(*multipliers))))

    def least(multiplier: str) -> Column:
        permuted = (get("hashes", at) * col(multiplier) for at in range(WINDOW))
        return F.least(*(value.bitwiseAND(HASH_MASK) for value in permuted))

    signed = banded.withColumns({"least_a": least("a"), "least_b": least("b")})
    return signed.withColumn("key", explode(keys))


def _band_key() -> Column:
    """Both rows of a band as one number, which is negative and so no key of a single row."""
    return bitwise_not(_pack_hashes("least_a", "least_b"))


def _row_keys() -> list[Column]:
    return [_pack_hashes("a", "least_a"), _pack_hashes("b", "least_b")]


def _pack_hashes(high: str, low: str) -> Column:
    return shiftleft(high, HASH_BITS).bitwiseOR(col(low))
