"""Secret detection: a high-recall regex extracts candidates and a random forest classifies them.

Most strings that look like keys are commit ids, long identifiers, paths or placeholders. The model
distinguishes them by length, character class transitions, dictionary word coverage, document path
and surrounding keywords. The scan itself requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from fundtrail.functions.arrays import bind, with_columns_no_pushdown
from fundtrail.llm import corpus, forest
from fundtrail.llm.forest import Forest

MASK = "[SECRET]"
CONTEXT_CHARS = 48
MAX_TRAINING_ROWS = 50_000

CANDIDATE_PATTERN = r"""(?x) (?<![A-Za-z0-9]) (?:
    -----BEGIN[A-Z\x20]{1,20}PRIVATE\x20KEY----- [A-Za-z0-9+/=\s]++
        (?:-----END[A-Z\x20]{1,20}PRIVATE\x20KEY-----)?
  | (?<=["']) (?<=[=:]\s{0,3}.) [^\s"']{8,}+ (?=["'])              # a quoted value
  | (?<=:) (?<=://[^\s:/@]{1,32}:) [^\s/@]{6,}+ (?=@)              # the password in a URL
  | (?<![_+/-]) [\w+/-]{16,}+ (?:\.[\w-]{10,}+){0,4} (?:==?(?![\w"']))?   # a long token
  | (?<=[=:]\x20?) [\w!\#$%*+@^-]{8,}+                              # a bare value
)"""

# Words that are common in identifiers, placeholders and prose, but rare in random strings.
DICTIONARY = """
    about access account admin after and api application array base before buffer build cache
    change check class client code com config connect content context control core count create
    data default delete demo dev document dummy element end error event example exception factory
    fake file filter for form from function get group handle header here home html http image index
    info ing input insert item java key lib line link list load local log main manage map ment
    message method model module name net new node number object option org output page param
    password path place private process project provider public query read replace request resource
    response result sample secret server service session set share source src start state static
    store string system table test text the this time tion token type update url user util value
    version view web with work write your
""".split()

# Key prefixes used by well-known services.
ISSUER_PREFIX_PATTERN = r"^(?:AKIA|ASIA|AIza|eyJ|gh[pousr]_|github_pat_|glpat-|[sr]k[-_]|xox[abprs]-|-----BEGIN)"
# Keywords that indicate a credential, a benign random-looking value, or a placeholder.
SECRET_KEYWORD_PATTERN = (
    r"secret|token|passw(?:or)?d|pwd|key|auth\w*|bearer|basic|credentials?|://[^\s:/]+:"
)
BENIGN_KEYWORD_PATTERN = (
    r"(?<![a-z])(?:sha\d*|md5|etag|id|base64)|hash|checksum|digest|commit|revision"
)
PLACEHOLDER_PATTERN = (
    r"example|sample|dummy|fake|placeholder|your|change|replace|redacted"
)
# Path categories: examples, configuration, and generated files that contain many digests.
PATH_PATTERNS = (
    r"test|example|sample|fixture|docs?/|readme",
    r"\.env|config|settings|secret|credential|\.ya?ml|\.ini|\.properties",
    r"lock|\.sum|\.min\.|manifest|checksum|changelog",
)


def train(
    findings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 31,
    depth: int = 12,
) -> Forest:
    """Train on labelled findings: ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    At most ``max_rows`` rows are used. Unlabelled rows are skipped, and null strings are treated as
    empty. Raises an error if either class is missing.
    """
    text_cols = ("value", "before", "after", "path")
    labelled = findings.select(*text_cols, col("is_secret").alias("label")).fillna(
        "", text_cols
    )
    examples = labelled.withColumn("features", extract_features(*map(col, text_cols)))
    return forest.fit(examples, max_rows, n_trees, depth)


def scan(
    docs: DataFrame,
    model: Forest,
    threshold: float = 0.5,
    path_column: str | None = "source",
) -> DataFrame:
    """Mask secrets in ``text`` and add ``n_candidates`` and ``findings`` columns.

    A finding is a candidate whose ``score``, the fraction of trees voting for it, is at least
    ``threshold``. It also has a zero-based ``start`` and a ``length``, both in code points of the
    original text. The secret itself is not included in any column.

    Each row is scanned independently and in full, regardless of its id. Null texts are returned as
    empty strings, and a missing path is treated as empty. Extra columns are passed through, and
    empty input produces empty output.
    """
    path = coalesce(corpus.optional_column(docs, path_column), lit(""))
    df = corpus.stash_columns(corpus.repartition_if_small(docs), path.alias("path"))
    # Each text splits into gaps[0], values[0], gaps[1], ..., with one more gap than values.
    gaps = col("gaps")
    values = col("values")
    scores = col("scores")
    df = with_columns_no_pushdown(
        df, {"values": regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)}
    )
    gaps_expr = when(size(values) > 0, split("text", CANDIDATE_PATTERN)).otherwise(
        array("text")
    )
    df = with_columns_no_pushdown(df, {"gaps": gaps_expr})

    def score_candidate(value: Column, i: Column) -> Column:
        # Include the previous candidate in the context, since it may be a long variable name.
        before = concat_ws("", get(values, i - 1), gaps[i])
        return model.vote(extract_features(value, before, gaps[i + 1], col("path")))

    def mask_segment(gap: Column, i: Column) -> Column:
        value = when(get(scores, i) >= threshold, MASK).otherwise(get(values, i))
        return concat_ws("", gap, value)

    return corpus.restore_columns(
        with_columns_no_pushdown(df, {"scores": transform(values, score_candidate)}),
        docs.columns,
        {
            "text": array_join(transform(gaps, mask_segment), ""),
            "n_candidates": size(values).cast("long"),
            "findings": _build_findings(gaps, values, scores, threshold),
        },
    )


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a candidate's feature vector as an array of doubles."""
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def build_features(context: Column) -> Column:
        def keyword_distance(pattern: str) -> Column:
            suffix = regexp_replace(
                context["before"], rf"(?s)^.*(?:{pattern})(?![a-z])", ""
            )
            return when(suffix != context["before"], F.length(suffix)).otherwise(
                CONTEXT_CHARS
            )

        features = [
            length,
            match_rate(r"[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"),
            match_rate(r"(?i)[a-z&&[^aeiouy]][aeiouy]"),
            match_rate(r"(.)(?=\1)"),
            *map(coverage, ("[0-9]", "[A-Z]", "[0-9a-fA-F]", "[^0-9a-zA-Z]")),
            coverage("(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))),
            value.rlike(ISSUER_PREFIX_PATTERN),
            *(context["path"].rlike(pattern) for pattern in PATH_PATTERNS),
            *map(
                keyword_distance,
                (SECRET_KEYWORD_PATTERN, BENIGN_KEYWORD_PATTERN, PLACEHOLDER_PATTERN),
            ),
            context["before"].rlike(r"""[=:]\s*["']?\z"""),
            context["after"].rlike(rf"^\W*(?:{PLACEHOLDER_PATTERN})\b"),
        ]
        return array(*(feature.cast("double") for feature in features))

    context = struct(
        lower(right(before, lit(CONTEXT_CHARS))).alias("before"),
        lower(left(after, lit(CONTEXT_CHARS))).alias("after"),
        lower(path).alias("path"),
    )
    return bind(context, build_features)


def _build_findings(
    gaps: Column, values: Column, scores: Column, threshold: float
) -> Column:
    """Return the position and score of each candidate that meets the threshold.

    End offsets are the prefix sums of the gap and value lengths.
    """

    def build_candidate(end: Column, i: Column) -> Column:
        length = F.length(values[i])
        start = (end - length).alias("start")
        return struct(start, length.alias("length"), scores[i].alias("score"))

    segment_lengths = transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    candidates = transform(_prefix_sums(segment_lengths), build_candidate)
    return F.filter(candidates, lambda candidate: candidate["score"] >= threshold)


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the stride at each step.

    Appending running totals one at a time would copy the array on every append, which takes
    quadratic time on a credential dump.
    """

    def add_shifted(totals: Column, stride: Column) -> Column:
        updated = transform(
            totals, lambda x, i: x + zeroifnull(get(totals, i - stride))
        )
        return when(stride < size(totals), updated).otherwise(totals)

    return aggregate(lit([1 << bit for bit in range(31)]), numbers, add_shifted)
