"""Line-level deduplication with an exact set-similarity join, using only Spark SQL functions.

Each line's tokens are sorted by ascending frequency. Two similar lines must share a token early in
that order, so only those prefixes are joined, using the length and positional filters of PPJoin
(Xiao et al., WWW 2008). A parity bitmap (Sandes et al., 2017) and, for long lines, an extended
prefix (Wang et al., SIGMOD 2012) prune most remaining pairs before their texts are compared. None
of the filters produces false negatives.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import pairwise
from math import log2
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.llm.frames import (
    DOC_KEY,
    document_key,
    threshold_as_fraction,
    let,
    hash_uniform,
    enrich_documents,
    workspace,
)
from natledger.operators.joins import broadcast_if_small, prepare_lookup_table
from natledger.session import Materializer, checkpoint

LINE_KEY = [*DOC_KEY, "line_no"]
FREQUENCY_BANDS = ["rare", "middle", "common"]
BITMAP_COLUMNS = [f"{band}_bits" for band in FREQUENCY_BANDS]

# Tokens are counted in 2**22 hash slots, so the lookup table sent to every task has a fixed size.
# The join is exact under any token order; a collision only makes a rare token look common.
SLOT_BITS = 22
# A token is encoded as its frequency level, 2 * log2(count), followed by this many hash bits.
HASH_BITS = 56
# Tokens at or above this level (32,768 distinct sets) are hot keys that may overload one task.
CROWDED_LEVEL = 30
# The required prefix overlap grows by one for every this many tokens of required line overlap.
TOKENS_PER_PREFIX_MATCH = 64
# Approximate number of candidate lines per token in the first round, and the growth per round.
FIRST_WAVE, WAVE_GROWTH = 8, 32
# A hot token's entries are joined in blocks of about this size to limit skew.
BLOCK_ENTRIES = 4_096

_OTHER_WHITESPACE = "\t\x0b\x0c\r"


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove from ``text`` every line that is a near-duplicate of an earlier line in the corpus.

    Text is split into lines on line feeds, and lines into distinct tokens on ASCII whitespace,
    without normalization. Two lines match if the Jaccard similarity of their tokens is at least
    ``threshold``. Lines are ordered by ``doc_id``, then line number; the earlier line may itself be
    removed. Adds ``n_lines``, the number of non-blank input lines, and ``n_removed``.

    All rows and blank lines are preserved. Null or empty text is unchanged and counts as 0 lines.
    Texts are never truncated. Documents without an id sort last, different texts with the same id
    are ordered by hash, and duplicate rows are treated as one document and get the same result.
    Empty input returns an empty DataFrame.
    """
    threshold_fraction = threshold_as_fraction(threshold)
    key_cols = document_key("text")
    # Compute the key up front, or it would be recomputed from the full text for every line.
    texts = docs.select(*key_cols, "text")
    with workspace(docs.sparkSession, dictionaries=False) as materialize:
        signatures = materialize(
            _build_set_signatures(
                _deduplicate_token_sets(_lines(texts)), threshold_fraction
            )
        )
        entries = materialize(
            _find_candidate_prefix_entries(signatures, threshold_fraction)
        )
        retained = signatures.join(
            _find_duplicate_sets(
                entries, signatures, texts, threshold_fraction, materialize
            ),
            "set_id",
            "left_anti",
        )
        # A document's sets are spread across partitions, so map-side aggregation would not help.
        retained = (
            retained.repartition(*DOC_KEY)
            .groupBy(DOC_KEY)
            .agg(F.collect_list("line_no").alias("kept"))
        )
        retained = checkpoint(retained)
    return enrich_documents(
        docs, retained, key_cols, lambda matched: _filter_text_lines(matched["kept"])
    )


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" " + _OTHER_WHITESPACE)) == ""


def _lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its ``LINE_KEY``, converting whitespace to spaces."""
    text = F.col("text")
    whitespace_pattern = f"[{_OTHER_WHITESPACE}]"
    normalized = F.when(
        text.rlike(whitespace_pattern), F.regexp_replace(text, whitespace_pattern, " ")
    )
    line_array = F.split(normalized.otherwise(text), "\n")
    lines = texts.select(*DOC_KEY, F.posexplode(line_array).alias("line_no", "line"))
    return lines.filter(F.ltrim("line") != "")


def _tokenize(line: Column | str) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _hash_slot(token_hash: Column | str) -> Column:
    return F.shiftrightunsigned(token_hash, 64 - SLOT_BITS)


def _deduplicate_token_sets(lines: DataFrame) -> DataFrame:
    """Return the ``hashes`` of each distinct token set and the key of its first occurrence."""
    hashes = F.transform(_tokenize("line"), lambda token: F.xxhash64(token))
    hashed = lines.select(
        *LINE_KEY, F.sort_array(F.array_distinct(hashes)).alias("hashes")
    )
    grouped = hashed.groupBy(F.xxhash64("hashes"), F.hash("hashes"), F.size("hashes"))
    return grouped.agg(F.min(F.struct(*LINE_KEY, "hashes")).alias("first")).select(
        "first.*"
    )


def _compute_frequency_levels(token_sets: DataFrame) -> DataFrame:
    """Return a single array of every slot's frequency level, followed by the band cutoffs."""
    tokens = token_sets.select(F.explode("hashes").alias("token"))
    counts = tokens.groupBy(_hash_slot("token").cast("int").alias("slot")).count()
    level = (2 * F.log2("count")).cast("int")
    packed_slot_level = F.when(F.col("count") >= 4, F.col("slot") * 128 + level)
    quantiles = [0.8 * i / len(BITMAP_COLUMNS) for i in range(1, len(BITMAP_COLUMNS))]
    aggregated = counts.agg(
        F.sort_array(
            F.array_append(F.collect_list(packed_slot_level), 128 << SLOT_BITS)
        ).alias("cells"),
        F.percentile(level, quantiles, F.col("count")).alias("cuts"),
    )
    levels = F.expr("""flatten(transform(cells, (cell, i) -> array_append(
             array_repeat(0Y, int(cell DIV 128 - coalesce(get(cells, i - 1) DIV 128, -1) - 1)),
             tinyint(cell % 128))))""")
    cutoffs = (
        _as_non_nullable(F.col("cuts")[i]).cast("tinyint")
        for i in range(len(quantiles))
    )
    return aggregated.select(F.concat(levels, F.array(*cutoffs)))


def _build_set_signatures(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``set_id``, size, bitmaps, line key and prefix of each token set.

    Token counts are computed in a subquery, so the shuffle of the sets is reused and texts are
    tokenized only once. Each reference to the subquery adds a copy of all levels to the task, so
    the cutoffs are read into a column.
    """
    frequency_levels = _compute_frequency_levels(token_sets)
    n_cutoffs = len(BITMAP_COLUMNS) - 1
    cutoffs = [
        F.shiftleft(F.col("cuts")[i].cast("long"), HASH_BITS) + i
        for i in range(n_cutoffs)
    ]

    def encode_token(token: Column) -> Column:
        level = F.coalesce(F.col("levels")[_hash_slot(token)], F.lit(0).cast("long"))
        return F.shiftleft(level, HASH_BITS).bitwiseOR(
            F.shiftrightunsigned(token, 64 - HASH_BITS)
        )

    def toggle_bit(bitmap: Column, token: Column) -> Column:
        bit_index = token.bitwiseAND(63).cast("int")
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    # Add the levels separately and use them once, so they are inlined, not copied into every row.
    with_levels = token_sets.withColumn("levels", frequency_levels.scalar())
    cutoff_levels = F.slice(frequency_levels.scalar(), -n_cutoffs, n_cutoffs).alias(
        "cuts"
    )
    encoded = with_levels.select(
        *LINE_KEY, cutoff_levels, F.transform("hashes", encode_token).alias("codes")
    )
    # Sort the cutoffs together with the codes to mark where each frequency band ends.
    ordered = encoded.withColumn(
        "codes", F.sort_array(F.concat("codes", F.array(cutoffs)))
    )
    bounds = [
        F.lit(0),
        *(F.array_position("codes", cutoff) for cutoff in cutoffs),
        F.size("codes") + 1,
    ]
    band_slices = (
        F.slice("codes", lower + 1, upper - lower - 1)
        for lower, upper in pairwise(bounds)
    )
    # Spark also runs a lambda's input in interpreted mode, so slice in a separate projection.
    banded = ordered.select(*LINE_KEY, *band_slices).toDF(*LINE_KEY, *FREQUENCY_BANDS)
    bitmaps = (
        F.aggregate(band, F.lit(0).cast("long"), toggle_bit) for band in FREQUENCY_BANDS
    )
    size = sum(map(F.size, FREQUENCY_BANDS)).cast("long")
    prefix_size = (
        size - _min_overlap(size, threshold) + _min_prefix_overlap(size, threshold)
    )
    prefix = F.slice(F.concat(*FREQUENCY_BANDS), 1, prefix_size.cast("int"))
    signatures = banded.select(
        F.monotonically_increasing_id(), size, *bitmaps, *LINE_KEY, prefix
    )
    return signatures.toDF("set_id", "size", *BITMAP_COLUMNS, *LINE_KEY, "prefix")


def _as_non_nullable(column: Column | str) -> Column:
    """Mark a never-null numeric column as non-nullable so that codegen omits null checks."""
    return F.coalesce(column, F.lit(0))


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    ceil_dividend = size * threshold.numerator + (threshold.denominator - 1)
    return F.call_function("div", ceil_dividend, F.lit(threshold.denominator))


def _min_prefix_overlap(size: Column, threshold: Fraction) -> Column:
    """Return how many tokens shared with a matching set are guaranteed to be in the prefix."""
    return (
        F.call_function(
            "div", _min_overlap(size, threshold), F.lit(TOKENS_PER_PREFIX_MATCH)
        )
        + 1
    )


def _candidate_filter(threshold: Fraction) -> Column:
    """Build the prefix, positional, length and bitmap join condition for ``a`` and ``b``."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    hamming_distance = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in BITMAP_COLUMNS
    )
    # Evaluate the bitmap filter first, since it rejects nearly every pair on its own.
    return F.expr(f"""a.token = b.token
        AND ({hamming_distance}) * {denominator + numerator} <= (a.size + b.size) * {denominator - numerator}
        AND b.size <= a.largest_match AND a.size <= b.largest_match""")


def _find_candidate_prefix_entries(
    signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the prefix tokens on which each set may match. Most sets have none and are pruned."""
    entries = signatures.select(
        "set_id", "size", *BITMAP_COLUMNS, F.posexplode("prefix").alias("pos", "token")
    )
    # At most ``max_overlap`` tokens can be shared, which bounds the size of a matching set.
    size = F.col("size")
    max_overlap = F.least(
        size, size - F.col("pos") + _min_prefix_overlap(size, threshold) - 1
    )
    max_match_size = (
        max_overlap
        - size
        + F.call_function(
            "div", max_overlap * threshold.denominator, F.lit(threshold.numerator)
        )
    )
    entries = entries.withColumn("largest_match", max_match_size).drop("pos")
    entries = entries.withColumns(
        {name: _as_non_nullable(name) for name in entries.columns}
    )
    is_hot_token = F.col("token") >= CROWDED_LEVEL << HASH_BITS
    cold_entries = entries.filter(~is_hot_token)
    join_condition = _candidate_filter(threshold) & F.expr("a.set_id != b.set_id")
    candidates = cold_entries.alias("a").join(
        cold_entries.alias("b").hint("merge"), join_condition, "left_semi"
    )
    return candidates.unionByName(entries.filter(is_hot_token))


def _find_duplicate_sets(
    entries: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``set_id`` of every set that matches an earlier one.

    One match is enough to mark a line as a duplicate. Each token's lines are therefore used as
    candidates in rounds of increasing size, and only lines still unmatched are checked in the next
    round. A large cluster of near-duplicates is resolved by its first few candidates, which avoids
    generating all of its pairs.
    """
    line_keys = signatures.select("set_id", *LINE_KEY).join(
        prepare_lookup_table(_assign_rounds(entries)), "set_id"
    )
    line_keys = prepare_lookup_table(line_keys)
    lines = materialize(
        _lines(texts.join(line_keys, DOC_KEY, "left_semi")).join(line_keys, LINE_KEY)
    )
    set_positions = line_keys.select(
        "set_id", "wave", F.struct(*LINE_KEY).alias("place")
    )
    entries = materialize(entries.join(set_positions, "set_id"))
    duplicate_ids = entries.select("set_id").limit(0)
    for (round_no,) in sorted(lines.select("wave").distinct().collect()):
        unmatched = entries.join(
            broadcast_if_small(duplicate_ids), "set_id", "left_anti"
        )
        pairs = _generate_candidate_pairs(
            unmatched, entries.filter(F.col("wave") == round_no), threshold
        )
        duplicate_ids = duplicate_ids.union(
            materialize(_verify_candidate_pairs(pairs, lines, threshold).distinct())
        )
    return broadcast_if_small(duplicate_ids)


def _assign_rounds(entries: DataFrame) -> DataFrame:
    """Assign each set a round (``wave``) by hash, scaled by its most frequent token's count."""
    token_counts = entries.groupBy("token").count().filter(F.col("count") > FIRST_WAVE)
    by_set = entries.join(prepare_lookup_table(token_counts), "token", "left").groupBy(
        "set_id"
    )
    scaled_rank = F.greatest(
        hash_uniform("set_id") * F.max("count") / FIRST_WAVE, F.lit(1.0)
    )
    return by_set.agg(F.ceil(F.log(float(WAVE_GROWTH), scaled_rank)).alias("wave"))


def _in_blocks(later: DataFrame, earlier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate both sides so each same-token pair shares one (``a_block``, ``b_block``).

    To limit skew, each side of a hot token is split into blocks, and every pair of blocks becomes a
    separate join key. Other tokens have one block per side.
    """

    def count_blocks(side: str) -> Column:
        return F.ceil(F.count_if(F.col("side") == side) / BLOCK_ENTRIES).alias(
            f"{side}_blocks"
        )

    tagged_tokens = later.select("token", F.lit("a")).union(
        earlier.select("token", F.lit("b"))
    )
    frequent_tokens = tagged_tokens.filter(
        F.col("token") >= int(2 * log2(BLOCK_ENTRIES)) << HASH_BITS
    )
    block_counts = (
        frequent_tokens.toDF("token", "side")
        .groupBy("token")
        .agg(count_blocks("a"), count_blocks("b"))
    )
    block_counts = prepare_lookup_table(
        block_counts.filter("a_blocks > 1 OR b_blocks > 1")
    )

    def salt_and_replicate(entries: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = entries.join(block_counts, "token", "left").fillna(
            1, ["a_blocks", "b_blocks"]
        )
        return with_counts.filter(f"{other_side}_blocks > 0").selectExpr(
            *entries.columns,
            f"pmod(xxhash64(token, set_id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )

    return salt_and_replicate(later, "a", "b"), salt_and_replicate(earlier, "b", "a")


def _generate_candidate_pairs(
    later: DataFrame, earlier: DataFrame, threshold: Fraction
) -> DataFrame:
    later, earlier = _in_blocks(later, earlier)
    same_blocks = F.expr("a.a_block = b.a_block AND a.b_block = b.b_block")
    join_condition = (
        _candidate_filter(threshold) & same_blocks & F.expr("b.place < a.place")
    )
    joined = later.alias("a").join(earlier.alias("b"), join_condition)
    required_overlap = _min_prefix_overlap(
        F.least("a.size", "b.size"), threshold
    ).alias("needed")
    total_size = F.expr("a.size + b.size AS sizes")
    pairs = joined.groupBy(
        "a.set_id", F.col("b.set_id").alias("other_id"), total_size, required_overlap
    ).count()
    return pairs.filter("count >= needed").select("set_id", "other_id", "sizes")


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later ``set_id`` of each pair whose raw tokens meet the Jaccard threshold."""
    joined = pairs.join(lines.alias("a"), "set_id").alias("a")
    joined = joined.join(lines.alias("b"), F.expr("other_id = b.set_id"))
    overlap = F.size(F.array_intersect(_tokenize("a.line"), _tokenize("b.line"))).cast(
        "long"
    )
    scaled_min_overlap = F.col("sizes") * threshold.numerator
    return joined.filter(
        overlap * (threshold.numerator + threshold.denominator) >= scaled_min_overlap
    ).select("a.set_id")


def _filter_text_lines(retained_line_nos: Column) -> Column:
    """Return a struct of ``text``, reduced to its blank and retained lines, and the line counts."""
    retained_line_nos = F.coalesce(retained_line_nos, F.array().cast("array<int>"))

    def build_result(lines: Column, blank_line_nos: Column) -> Column:
        output_lines = F.transform(
            F.sort_array(F.concat(retained_line_nos, blank_line_nos)),
            lambda i: lines[i],
        )
        n_lines = (F.size(lines) - F.size(blank_line_nos)).cast("long")
        return F.struct(
            F.when(F.col("text").isNotNull(), F.array_join(output_lines, "\n")).alias(
                "text"
            ),
            n_lines.alias("n_lines"),
            (n_lines - F.size(retained_line_nos)).alias("n_removed"),
        )

    def filter_lines(lines: Column) -> Column:
        line_no_if_blank = F.transform(
            lines, lambda line, i: F.when(_is_blank(line), i)
        )
        return let(
            F.filter(line_no_if_blank, F.isnotnull),
            lambda blank_line_nos: build_result(lines, blank_line_nos),
        )

    return let(F.split(F.coalesce("text", F.lit("")), "\n"), filter_lines)
