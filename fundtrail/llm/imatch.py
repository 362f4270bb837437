"""I-Match fingerprints (Chowdhury et al., 2002) with lexicon randomisation (Kołcz et al., 2004).

Very common terms do not distinguish documents, and very rare ones are typos, ids and dates. The
*lexicon* holds the terms with a mid-range inverse document frequency (IDF), and a text's primary
signature is the hash of its sorted distinct lexicon terms. A single changed term changes that
hash, so the lexicon is also randomly partitioned into subsets, each with its own signature. An
edit that adds or removes d lexicon terms changes at most d subset signatures.

The lexicon may cover little of a text that is in a rare language, or that has so many
near-duplicates that its terms look common. Such a text is padded with fallback terms of its own,
in ascending hash order so that near-duplicates select the same ones. In that case, an edit of d
terms changes at most 2d subset signatures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fundtrail.functions.arrays import bind
from fundtrail.llm import corpus
from fundtrail.operators.joins import skew_aware_join

# Natural-log IDF bounds: terms found in between 1 in 3,000 and 37% of distinct texts. The lower
# bound is below ln 3, so near-duplicates that make up a third of the texts keep their terms.
IDF_RANGE = (1.0, 8.0)
# Minimum fraction of a text's terms that its fingerprint covers, rounded down to whole terms.
MIN_COVERAGE = 0.25
NUM_SUBSETS = 64
MAX_BROADCAST_TERMS = 2_000_000
MAX_BROADCAST_TEXTS = 1_000_000
# Sentinel term added to every text and lexicon, so texts with no other terms are not dropped.
PRESENT_MARKER = 0


def terms(text: Column) -> Column:
    """Return the 64-bit hashes of a text's distinct, lowercased alphanumeric tokens."""
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = IDF_RANGE
) -> DataFrame:
    """Materialize each ``term`` whose ``idf``, ln(texts / texts with the term), is in range.

    Identical texts count once: each is weighted by 1 / its number of occurrences, which avoids
    shuffling the text to deduplicate it. Regardless of corpus size, the lexicon has at most
    e^(upper IDF bound) times as many terms as the average text.
    """
    staging = corpus.MetadataStaging(docs)
    texts = corpus.select_keyed_texts(docs).select(
        "text", xxhash64("text").alias("digest")
    )
    duplicates = staging.stage(texts.groupBy("digest").count().filter("count > 1"))
    n_groups, n_redundant = duplicates.selectExpr(
        "count(*)", "coalesce(sum(count - 1), 0)"
    ).first()
    if n_groups <= MAX_BROADCAST_TEXTS:
        texts = texts.join(broadcast(duplicates), "digest", "left")
    else:
        texts = skew_aware_join(texts, duplicates, ["digest"], "left")
    return staging.stage(
        texts.withColumn("vote", 1 / coalesce("count", lit(1)))
        .select("vote", explode(terms(col("text"))).alias("term"))
        .groupBy("term")
        .agg(log(lit(docs.count() - n_redundant) / F.round(F.sum("vote"))).alias("idf"))
        .filter(col("idf").between(*idf_range))
    )


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    n_subsets: int = NUM_SUBSETS,
    carry: Sequence[str] = (),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, the ``carry`` columns and ``signatures``.

    The first signature covers the whole lexicon. Each of the rest covers one subset, and is null
    if the text has no term in it. Texts with too few lexicon terms are padded to ``MIN_COVERAGE``.
    If a text is too short to have any terms even then, the first signature hashes all its terms,
    or the text itself if it has none (e.g. empty or null text). Input already partitioned by
    ``carry`` columns is not shuffled, unless the lexicon is too large to broadcast.

    Null ids are preserved and duplicate rows collapse to one. Columns not in ``carry`` are
    ignored. Empty input produces empty output.
    """
    carry_aliases = {f"carried_{i}": name for i, name in enumerate(carry)}
    texts = corpus.select_keyed_texts(
        docs, *(col(name).alias(alias) for alias, name in carry_aliases.items())
    )
    doc_terms = (
        texts.withColumn("terms", sort_array(terms(col("text"))))
        .withColumn("whole_text", coalesce(_signature(col("terms")), xxhash64("text")))
        .withColumn("n_needed", floor(size("terms") * MIN_COVERAGE))
        .select(
            "*", posexplode(array_append("terms", PRESENT_MARKER)).alias("rank", "term")
        )
        .selectExpr(
            *carry_aliases, "doc", "whole_text", "term", "rank < n_needed AS in_reserve"
        )
    )
    lookup = lexicon.select("term").union(
        docs.sparkSession.range(PRESENT_MARKER, PRESENT_MARKER + 1)
    )
    lookup = lookup.withColumn("in_lexicon", col("term") != PRESENT_MARKER)
    if lexicon.count() <= max_broadcast_terms:
        doc_terms = doc_terms.join(broadcast(lookup), "term", "left")
    else:
        doc_terms = skew_aware_join(doc_terms, lookup, ["term"], "left")

    def build_signatures(in_order: Column) -> Column:
        primary = coalesce(_signature(in_order), "whole_text")
        return array_prepend(_subset_signatures(in_order, n_subsets), primary)

    sorted_terms = _pad_with_fallback_terms(col("known"), col("reserve"))
    fingerprints = (
        doc_terms.filter("in_reserve OR in_lexicon IS NOT NULL")
        .groupBy(*carry_aliases, "doc", "whole_text")
        .agg(
            collect_set(when(col("in_lexicon"), col("term"))).alias("known"),
            collect_set(when(col("in_reserve"), col("term"))).alias("reserve"),
        )
        .select(
            "doc",
            *carry_aliases,
            bind(sorted_terms, build_signatures).alias("signatures"),
        )
    )
    return corpus.to_report(fingerprints).withColumnsRenamed(carry_aliases)


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures among those non-null in either fingerprint."""
    matching = zip_with(left, right, lambda a, b: when(a == b, a))
    present = zip_with(left, right, lambda a, b: coalesce(a, b))
    return size(array_compact(matching)) / size(array_compact(present))


def as_text(signatures: Column) -> Column:
    """Format a fingerprint as colon-separated lowercase hex signatures."""
    return lower(array_join(transform(signatures, lambda sig: F.hex(sig)), ":", ""))


def _pad_with_fallback_terms(lexicon_terms: Column, fallback_terms: Column) -> Column:
    """Pad the lexicon terms to the size of ``fallback_terms``, lowest hash first, and sort."""
    candidates = array_union(lexicon_terms, sort_array(fallback_terms))
    return sort_array(
        F.slice(candidates, 1, greatest(size(lexicon_terms), size(fallback_terms)))
    )


def _signature(in_order: Column) -> Column:
    return when(size(in_order) > 0, xxhash64(in_order))


def _subset_signatures(in_order: Column, n_subsets: int) -> Column:
    """Return a 32-bit signature per subset. Terms are hashes, so modulo assigns them randomly.

    Terms are first bucketed into groups of eight subsets, which avoids most of the comparisons.
    """

    def hash_group(group_start: Column) -> Column:
        members = F.filter(
            in_order, lambda term: pmod(term, n_subsets).bitwiseAND(~7) == group_start
        )
        subset_ids = sequence(group_start, least(group_start + 7, lit(n_subsets - 1)))
        return bind(
            members,
            lambda terms: transform(subset_ids, lambda k: hash_subset(terms, k)),
        )

    def hash_subset(terms: Column, k: Column) -> Column:
        members = F.filter(terms, lambda term: pmod(term, n_subsets) == k)
        return shiftrightunsigned(bind(members, _signature), 32)

    return flatten(transform(lit(list(range(0, n_subsets, 8))), hash_group))
