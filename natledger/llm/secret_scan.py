"""Detect credentials in text using only built-in Spark SQL functions.

Three regexes match common secret formats. In addition, every long token is scored by two
character-level Markov chains, one trained on random strings and one on ordinary identifiers, and
is reported if it is much more likely under the random model.
"""

from __future__ import annotations

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.llm.frames import let, hash_uniform

SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
# The lookbehinds don't affect the matches; they avoid retrying at every character of a short run.
HEX_RUN_PATTERN = r"(?<![0-9a-f])[0-9a-f]{16,}"
LONG_TOKEN_PATTERN = r"(?<![\w+/-])[\w+/-]{16,}={0,2}"

ALPHABET = string.ascii_letters + string.digits + "+/_-="

# Words that are common in identifiers but may be missing from a prose corpus.
CODE_WORDS = """
    abstract access account adapter add api application array async auth backup base64 buffer build
    by cache callback check class click client column com config connection context controller count
    create data default delete docs download element error event example exception export factory
    field file filter find for format from function get group handler html http id image index
    input instance int32 item java job json key length lib line link list listener load local lock
    manager map max message method module name network new node number object of org output package
    page parse path pool project property provider public query queue read request response result
    row server service session set sha256 size source src start state string system table task test
    thread timeout to type update url user utf8 util v2 value version view window with write x86 xml
""".split()

_LOWEST = ord(min(ALPHABET))
_SPAN = ord(max(ALPHABET)) - ord(min(ALPHABET)) + 1
_CUMSUM_BLOCK_SIZE = 64


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary text), in bits, for each character transition."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio in bits for a token of 2+ ``ALPHABET`` characters."""
        log_ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _bigram_indexes(token),
            F.lit(0.0),
            lambda acc, bigram: acc + log_ratios[bigram],
        )


def fit_randomness_model(
    samples: DataFrame, smoothing: float = 0.02
) -> RandomnessModel:
    """Fit both Markov chains on a DataFrame with ``sample`` and ``is_random`` columns.

    Characters outside ``ALPHABET`` and rows containing nulls are ignored. ``smoothing`` is the
    probability mass spread uniformly over all characters, which limits the influence of a single
    rare transition. With no samples the chains are identical and the model flags nothing.
    """
    token = F.regexp_replace("sample", r"[^\w+/=-]", "").alias("token")
    tokens = samples.select("is_random", token).filter(F.length("token") > 1)
    bigrams = tokens.select(
        "is_random", F.explode(_bigram_indexes(F.col("token"))).alias("step")
    )
    count_rows = bigrams.groupBy("is_random", "step").count().collect()
    counts = {(is_random, bigram): count for is_random, bigram, count in count_rows}

    def transition_probs(is_random: bool, first: int) -> list[float]:
        observed = [
            counts.get((is_random, first * _SPAN + second), 0)
            for second in range(_SPAN)
        ]
        total = sum(observed) + 1
        uniform = 1 / len(ALPHABET)
        return [
            (1 - smoothing) * (count + uniform) / total + smoothing * uniform
            for count in observed
        ]

    rows = (
        zip(transition_probs(True, first), transition_probs(False, first))
        for first in range(_SPAN)
    )
    return RandomnessModel(
        tuple(round(math.log2(a / b), 3) for row in rows for a, b in row)
    )


def generate_training_samples(
    docs: DataFrame, sample_documents: int = 500, count: int = 6_000
) -> DataFrame:
    """Generate ``sample`` and ``is_random`` training rows for use when no labeled data exists.

    Negative samples are the plain words of at most ``sample_documents`` texts, plus ``count``
    identifiers built from ``CODE_WORDS`` in common naming conventions. Positive samples are
    ``count`` digests in common encodings.
    """
    texts = docs.select("text").filter(
        hash_uniform("text") * docs.count() < 2 * sample_documents
    )
    texts = (
        texts.dropna().distinct().orderBy(hash_uniform("text")).limit(sample_documents)
    )
    plain_words = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z][a-z]{2,}(?=[.,]?(\s|$))"), 0
    )
    words = texts.select(
        F.explode(F.array_distinct(plain_words)).alias("word")
    ).distinct()
    prose = words.select(F.explode(F.array("word", F.initcap("word"), F.upper("word"))))

    ids = docs.sparkSession.range(count)
    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    word_indexes = (
        F.pmod(F.hash("id", F.lit(position)), F.lit(len(CODE_WORDS)))
        for position in range(4)
    )
    parts = [vocabulary[index] for index in word_indexes]
    joined = [F.concat_ws(sep, *parts) for sep in ("", "_", "-", "/")]
    dated = F.concat_ws(
        "-", joined[1], F.date_add(F.lit("2010-01-01"), F.col("id").cast("int"))
    )
    styles = [*joined, F.upper(joined[1]), F.concat(*map(F.initcap, parts)), dated]
    dividers = [F.lit(char * 3) for char in "-_/+"]
    identifiers = ids.select(F.explode(F.array(*styles, *dividers)))

    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    base36 = F.conv(F.substring(digest, 1, 15), 16, 36)
    short_hex = F.substring(digest, 1, 16)
    encodings = [short_hex, F.upper(short_hex), base36, F.lower(base36), base64]
    positives = ids.select(
        F.explode(F.array(*encodings, F.translate(base64, "+/", "-_")))
    )

    negatives = (
        prose.union(identifiers).toDF("sample").withColumn("is_random", F.lit(False))
    )
    return negatives.union(positives.withColumn("is_random", F.lit(True)))


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = 12.0
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    The full ``text`` is scanned. Offsets are zero-based code points, and ``end`` is exclusive.
    Findings are sorted by start, then in ``SECRET_KINDS`` order. Findings of the same kind never
    overlap; findings of different kinds may.

    - ``assign``: a password, secret, token or API key with a value of 12 or more characters; the
      span runs from the name to the end of the value.
    - ``access``: ``AKIA`` followed by 14 or more uppercase letters or digits.
    - ``hex``: 16 or more lowercase hexadecimal digits.
    - ``random``: a token of 16 or more characters with a model score of at least ``min_bits``.

    Null or empty text has no findings. Each row is scanned independently, including duplicates,
    and an empty input produces an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rules = [
        (ASSIGNMENT_PATTERN, _has_long_value),
        (ACCESS_KEY_PATTERN, F.isnotnull),
        (HEX_RUN_PATTERN, F.isnotnull),
        (LONG_TOKEN_PATTERN, lambda match: model.evidence(match) >= min_bits),
    ]
    spans = F.concat(
        *(_find_match_spans(text, rank, *rule) for rank, rule in enumerate(rules))
    )

    def to_finding(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return docs.withColumn("secrets", F.transform(F.sort_array(spans), to_finding))


def _has_long_value(assignment: Column) -> Column:
    return (
        F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_CHARS
    )


def _bigram_indexes(token: Column) -> Column:
    """Return the lookup table index of each character bigram in ``token``."""

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes))
        return F.transform(next_codes, lambda code, i: codes[i] * _SPAN + code)

    return let(
        F.transform(F.split(token, ""), lambda char: F.ascii(char) - _LOWEST),
        encode_bigrams,
    )


def _find_match_spans(text: Column, rank: int, pattern: str, predicate) -> Column:
    """Return the spans of the ``pattern`` matches that satisfy ``predicate``.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.filter(
            F.zip_with(matches, _cumulative_sums(strides), to_span), F.isnotnull
        )

    def to_span(match: Column, end: Column) -> Column:
        fields = (
            (end - F.length(match)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
        )
        return F.when(predicate(match), F.struct(*fields))

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.exists(matches, predicate), locate_matches(matches)
        ).otherwise(F.array()),
    )


def _cumulative_sums(values: Column) -> Column:
    """Compute cumulative sums in blocks, because appending to an array copies all of it."""

    def prefix_sums(numbers: Column, initial: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    prefix_sums(block, offset), 2, _CUMSUM_BLOCK_SIZE
                ),
            )
        )

    def split_into_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_CUMSUM_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(numbers, start, _CUMSUM_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), accumulate_blocks)
