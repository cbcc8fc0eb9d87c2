"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004), in plain Spark SQL.

A document is reduced to its distinct mid-frequency terms, which excludes both stop words and typos.
A hash of the sorted terms is invariant to reordering and to edits outside the lexicon, but not to other edits.
Additional hashes are therefore computed over random lexicon subsets, each unaffected by some edits. The subsets
shrink at each step: large ones match only near-duplicates, while small ones also match long texts that partly overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tapemill.functions.numeric import null_to_zero
from tapemill.operators.staging import broadcast_if_small, stage

_SEPARATOR = "-"
# Lexicon terms represent a text only if they meet a minimum count and a minimum share (1 / divisor) of its terms.
_MIN_TERMS = 5
_MIN_TERM_SHARE_DIVISOR = 5


def _terms() -> Column:
    """Tokenize ``text`` into distinct lowercase alphanumeric terms."""
    return array_remove(
        array_distinct(split(lower("text"), r"[^\p{L}\p{M}\p{N}]+")), ""
    )


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = (2.0, 10.0)
) -> DataFrame:
    """Return each ``term`` that occurs in at least two distinct texts and has an ``idf`` within ``idf_range``.

    The IDF is ``ln(distinct texts / distinct texts containing the term)``. Its upper bound caps the lexicon size at
    the average terms per document times ``exp(upper bound)``, regardless of corpus size. Null text is treated as
    empty. Texts are deduplicated first, so duplicates cannot push their terms out of the range.
    """
    texts = docs.select(coalesce("text", lit("")).alias("text"))
    num_texts = texts.select(xxhash64("text")).distinct().count()
    doc_frequencies = (
        texts.distinct()
        .select(explode(_terms()).alias("term"))
        .groupBy("term")
        .count()
        .filter("count > 1")
    )
    term_idfs = doc_frequencies.select(
        "term", log(lit(num_texts) / col("count")).alias("idf")
    )
    return stage(term_idfs.filter(col("idf").between(*idf_range)), "lexicon")


def _collect_term_hashes(
    docs: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the sorted hashes of lexicon terms (``codes``) and all terms (``all_codes``) per text, keyed by ``keys``.

    Spark sorts the rows it collects into sets, and one row per term is many times larger than the text. To limit
    that cost, the first term's row carries all the hashes, and other rows are collected only if their term is not in
    the lexicon. Terms are tracked by position because lexicon and non-lexicon terms can have colliding hashes.
    """
    tokenized = docs.select(*keys, _terms().alias("terms"))
    hashed = tokenized.withColumn(
        "hashes", transform("terms", lambda term: F.hash(term))
    )
    terms = hashed.select(
        *keys, "hashes", posexplode_outer("terms").alias("position", "term")
    )
    terms = terms.withColumn(
        "hashes", when(null_to_zero("position") == 0, col("hashes"))
    )

    joined_terms = terms.join(
        broadcast_if_small(lexicon.select("term", lit(True).alias("listed"))),
        "term",
        "left",
    )
    flagged_terms = joined_terms.select(
        *keys, "hashes", when(isnull("listed"), col("position")).alias("unlisted")
    )
    texts = (
        flagged_terms.filter(isnotnull("hashes") | isnotnull("unlisted"))
        .groupBy(*keys)
        .agg(
            first("hashes", ignorenulls=True).alias("hashes"),
            collect_set("unlisted").alias("unlisted"),
        )
    )

    lexicon_positions = array_except(
        transform("hashes", lambda _, position: position), "unlisted"
    )
    hash_exprs = {
        "codes": transform(lexicon_positions, lambda position: get("hashes", position)),
        "all_codes": "hashes",
    }
    return texts.select(
        *keys,
        *(
            sort_array(array_distinct(expr)).alias(name)
            for name, expr in hash_exprs.items()
        ),
    )


def _hex(number: Column, digits: int) -> Column:
    return lower(lpad(F.hex(shiftrightunsigned(number, 64 - 4 * digits)), digits, "0"))


def _sample_quarter(hashes_col: str, seed: int) -> Column:
    return F.filter(
        hashes_col, lambda term_hash: F.hash(term_hash, lit(seed)) >= 2**30
    ).alias(hashes_col)


def _select_signature_hashes(threshold_scale: float = 1.0) -> Column:
    """Select a text's lexicon term hashes if their count meets the scaled minimum, otherwise all its term hashes."""
    min_terms = greatest(lit(_MIN_TERMS), size("all_codes") / _MIN_TERM_SHARE_DIVISOR)
    return when(size("codes") >= min_terms * threshold_scale, col("codes")).otherwise(
        col("all_codes")
    )


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    num_samples: int = 16,
    num_steps: int = 5,
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of hyphen-separated hex signatures for each full ``text``.

    The first signature uses the whole lexicon and is the classic deduplication key. Each of ``num_samples`` samples
    then randomly downsamples the lexicon to a quarter ``num_steps`` times, adding one signature per subset. A
    signature is empty if the text has no terms in that subset.

    A large cluster of near-duplicates makes its terms too frequent for the lexicon, leaving only those introduced by
    edits. A text with fewer than five, or less than a fifth, of its terms in the lexicon therefore falls back to all
    its terms. Each sample uses a slightly lower fallback threshold than the previous one, so texts on either side of
    a threshold remain similar. Only a text with no terms is hashed by its raw bytes.

    Null text is treated as empty. Rows are deduplicated on ``keys`` and text; null keys are preserved. Other
    columns are ignored, and an empty input produces no rows.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    texts = docs.select(
        *map(Column.alias, map(col, keys), key_aliases),
        coalesce("text", lit("")).alias("text"),
    )
    term_hashes = _collect_term_hashes(
        texts.withColumn("whole", xxhash64("text")), lexicon, ["whole", *key_aliases]
    )

    base_signature = _hex(
        when(size("all_codes") > 0, xxhash64(_select_signature_hashes())).otherwise(
            col("whole")
        ),
        16,
    )
    subset_cols = [f"subset_{sample}" for sample in range(num_samples)]
    initial_subsets = (
        _select_signature_hashes(1 - sample / (2 * num_samples)).alias(name)
        for sample, name in enumerate(subset_cols)
    )
    fingerprints = term_hashes.select(
        *key_aliases, base_signature.alias("fingerprint"), *initial_subsets
    )
    for step in range(num_steps):
        sampled_subsets = (
            _sample_quarter(name, step * num_samples + sample)
            for sample, name in enumerate(subset_cols)
        )
        signatures = (
            when(size(name) > 0, _hex(xxhash64(name), 8)).otherwise("")
            for name in subset_cols
        )
        fingerprints = fingerprints.select(
            *key_aliases, "fingerprint", *sampled_subsets
        )
        fingerprints = fingerprints.withColumn(
            "fingerprint", concat_ws(_SEPARATOR, "fingerprint", *signatures)
        )
    return fingerprints.select(*key_aliases, "fingerprint").toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring those empty in both; null if either input is null."""

    def compare_signatures(left_sig: Column, right_sig: Column) -> Column:
        return when((left_sig != "") | (right_sig != ""), left_sig == right_sig)

    match_flags = array_compact(
        zip_with(split(left, _SEPARATOR), split(right, _SEPARATOR), compare_signatures)
    )
    return try_divide(
        array_size(array_remove(match_flags, False)), array_size(match_flags)
    )
