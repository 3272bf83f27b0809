"""Scan text for credentials and filter out false positives with a random forest.

A high-recall regex extracts candidate secrets. Most matches are hashes, ids, numbers, long words or placeholders,
so a random forest trained on manually labelled findings classifies each candidate by its length, character
transitions, dictionary coverage, document path and surrounding words.

The scan uses only built-in SQL functions, and the trained trees are compiled to SQL, so no Python runs on executors.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.llm.rows import PassthroughColumns
from modelyard.operators.joins import lookup_join
from modelyard.session import materialise
from modelyard.sources import files

# Supported secret formats. Each regex starts with a cheap check that fails fast at most positions.
_CANDIDATE_FORMATS = {
    "quoted value": r"""(?<=["'])(?<=[=:]["']|[=:] ["'])[^\s"']{8,}+(?=["'])""",
    "password in a URL": r"(?<=:)(?=[^\s/:@]++@)(?<=://[^\s/:@]{0,64}:)[^\s/:@]++",
    "body of a private key": r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)[A-Za-z0-9+/=\r\n]{15,}[A-Za-z0-9+/=]",
    "signed web token": r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
    "hexadecimal or base-64 run": r"[A-Za-z0-9_+/-]{16,}+={0,2}",
}
CANDIDATE_PATTERN = f"(?<![A-Za-z0-9_+/-])(?:{'|'.join(_CANDIDATE_FORMATS.values())})"
CONTEXT_CHARS = 48
SHORTEST_WORD, LONGEST_WORD = 3, 8

# Keywords that indicate a credential, a non-sensitive identifier or a placeholder, respectively.
SECRET_WORDS = "secret|token|key|passw|pwd|credential|auth|bearer|private"
IDENTIFIER_WORDS = r"commit|sha\d|md5|hash|digest|checksum|uuid|(?<![a-z])id\b|revision|version|etag|integrity|public"
PLACEHOLDER_WORDS = "example|sample|dummy|your|here|changeme|placeholder|redacted|xxxx"
# Patterns for paths that typically contain credentials or false positives, respectively.
SECRET_PATHS = r"\.env|config|settings|credential|secret|deploy|\.pem|\.npmrc"
HARMLESS_PATHS = r"test|example|sample|fixture|docs?/|\.md\b|lock\b|\.sum\b"

_FINDING_COLUMNS = ("candidate", "before", "after", "path")


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for training ``trees`` trees of ``max_depth`` on at most ``max_rows`` labelled findings."""

    trees: int = 32
    max_depth: int = 8
    max_rows: int = 50_000
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class SecretFilter:
    """A trained forest whose ``trees`` are SQL expressions over ``features`` computed using ``dictionary``."""

    dictionary: list[str]
    trees: list[str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the filter as a single JSON document."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretFilter":
        """Load a filter written by ``save``."""
        return cls(**files.read_json(spark, path))


def find_common_words(
    docs: DataFrame, size: int = 5_000, text_col: str = "text"
) -> list[str]:
    """Return the ``size`` most frequent lowercase ASCII words of 3 to 8 letters in the corpus."""
    pattern = f"(?<![A-Za-z0-9])[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?![A-Za-z0-9])"
    words = docs.select(
        F.explode(F.regexp_extract_all(text_col, F.lit(pattern), 0)).alias("word")
    )
    return [
        row.word
        for row in words.groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .take(size)
    ]


def find_candidates(
    docs: DataFrame,
    path_col: str = "source",
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Extract every ``candidate`` with its key, ``path``, ``start`` offset and ``before`` and ``after`` context.

    Texts are scanned in full. ``start`` is a zero-based character offset, and ``version`` is a hash that distinguishes
    texts with the same key. Null or empty texts yield no candidates, and null paths become empty strings. Rows with
    the same key, path and text are deduplicated, and other columns are ignored.
    """
    df = docs.select(
        *alias_columns(
            key=F.col(key_col),
            path=F.coalesce(F.col(path_col).cast("string"), F.lit("")),
            text=F.col(text_col),
        )
    )
    # Wrap the regex in a generator so Spark evaluates it once for both the filter and the projection.
    matched = df.withColumn(
        "candidate",
        F.explode(F.array(F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0))),
    )
    split = matched.filter(F.size("candidate") > 0).select(
        "key",
        "path",
        "candidate",
        *alias_columns(
            version=F.xxhash64("text"), gap=F.split("text", CANDIDATE_PATTERN)
        ),
    )
    triples = F.arrays_zip(
        "candidate", "gap", F.slice("gap", 2, F.size("candidate")).alias("next_gap")
    )
    exploded = split.select("key", "path", "version", F.posexplode(triples)).filter(
        "col.candidate is not null"
    )
    findings = exploded.select(
        *["key", "path", "version", "pos", "col.candidate"],
        *alias_columns(
            before=f"right(col.gap, {CONTEXT_CHARS})",
            after=f"left(col.next_gap, {CONTEXT_CHARS})",
        ),
        *alias_columns(passed="length(col.gap) + length(col.candidate)"),
    ).distinct()
    end_offset = F.sum("passed").over(
        Window.partitionBy("key", "path", "version").orderBy("pos")
    )
    return findings.select(
        F.col("key").alias(key_col),
        "version",
        (end_offset - F.length("candidate")).alias("start"),
        *_FINDING_COLUMNS,
    )


def train_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    label: str = "is_secret",
) -> SecretFilter:
    """Train a random forest on ``find_candidates`` output with a boolean ``label``, ignoring unlabelled rows.

    Each leaf predicts its fraction of true secrets. With no labelled rows, the model flags every candidate as a secret.
    """
    words = sorted({word for word in dictionary if re.fullmatch("[a-z]+", word)})
    labelled = findings.select(
        *_FINDING_COLUMNS, F.col(label).cast("double").alias("label")
    )
    labelled = labelled.dropna(subset=["candidate", "label"])
    sample = labelled.orderBy(
        uniform(settings.seed, "findings", *labelled.columns)
    ).limit(settings.max_rows)
    train_df = materialise(_with_features(sample, words).select("label", "features.*"))
    if train_df.isEmpty():
        return SecretFilter(words, ["1D"])

    feature_names = train_df.columns[1:]
    forest = RandomForestRegressor(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=2,
        seed=settings.seed,
    ).fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            train_df
        )
    )
    return SecretFilter(
        words,
        [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
            for tree in forest.trees
        ],
    )


def classify_findings(
    findings: DataFrame, model: SecretFilter, threshold: float = 0.5
) -> DataFrame:
    """Add the model's ``score`` (0 to 1) and an ``is_secret`` flag, replacing existing columns with those names."""
    score_sum = F.expr(
        f"aggregate(array({', '.join(model.trees)}), 0D, (total, vote) -> total + vote)"
    )
    passthrough = PassthroughColumns(
        findings.drop("score", "is_secret"), *_FINDING_COLUMNS
    )
    scored = _with_features(passthrough.rows, model.dictionary)
    scored = scored.select(
        "*", F.explode(F.array(score_sum / len(model.trees))).alias("score")
    )
    return passthrough.restore(scored, "score").withColumn(
        "is_secret", F.col("score") >= threshold
    )


def redact_secrets(
    docs: DataFrame,
    findings: DataFrame,
    replacement: str = "<SECRET>",
    key_col: str = "doc_id",
) -> DataFrame:
    """Substitute ``replacement`` for every occurrence in ``text`` of a secret flagged in ``findings``.

    Each text is matched only against its own secrets, even with duplicate or null keys. Other columns are preserved.
    """
    secrets_by_doc = findings.filter("is_secret").groupBy(
        F.struct(key_col, "version").alias("_document")
    )
    longest_first = F.sort_array(
        F.collect_set(F.struct(F.length("candidate"), "candidate")), asc=False
    )["candidate"]
    passthrough = PassthroughColumns(docs, key_col, "text")
    keyed_docs = passthrough.rows.withColumn(
        "_document", F.struct(key_col, F.xxhash64("text").alias("version"))
    )
    joined = lookup_join(
        keyed_docs, secrets_by_doc.agg(longest_first.alias("_secrets")), ["_document"]
    )
    redacted = F.aggregate(
        "_secrets",
        "text",
        lambda text, secret: F.replace(text, secret, F.lit(replacement)),
    )
    return passthrough.restore(joined.withColumn("text", F.coalesce(redacted, "text")))


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add the ``features`` struct, wrapped in a generator so it is evaluated once for all trees."""
    features = {
        **_shape_features(),
        "dictionary_coverage": _dictionary_coverage(dictionary),
        **_context_features(),
    }
    feature_cols = [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    ]
    return findings.withColumn("features", F.explode(F.array(F.struct(*feature_cols))))


def _shape_features() -> dict[str, Column]:
    """Build length and character-class features. The classes are lowercase (a), uppercase (A), digit (0) and other."""
    length = F.length("candidate")
    char_classes = F.translate(
        "candidate",
        string.ascii_letters + string.digits,
        "a" * 26 + "A" * 26 + "0" * 10,
    )

    def match_rate(text: Column | str, pattern: str) -> Column:
        return F.try_divide(F.regexp_count(text, F.lit(pattern)), length)

    return {
        "length": length,
        "upper_share": match_rate(char_classes, "A"),
        "digit_share": match_rate(char_classes, "0"),
        "other_share": match_rate(char_classes, "[^aA0]"),
        "kind_transitions": match_rate(char_classes, "a+|A+|0+|[^aA0]+"),
        "case_transitions": match_rate(char_classes, "(?=aA|Aa)"),
        "digit_transitions": match_rate(char_classes, "(?=[aA]0|0[aA])"),
        "repeat_transitions": match_rate("candidate", r"(.)(?=\1)"),
    }


def _dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """Return the fraction of the candidate's characters covered by dictionary or placeholder words."""
    word_literals = ", ".join(
        f"'{word}'" for word in [*dictionary, *PLACEHOLDER_WORDS.split("|")]
    )
    lookaheads = (
        f"regexp_extract_all(lower(candidate), '(?s)(?=(.{{1,{LONGEST_WORD}}}))')"
    )
    prefixes = f"transform(sequence({LONGEST_WORD}, {SHORTEST_WORD}), size -> left(piece, size))"
    longest_match = f"coalesce(length(get(filter({prefixes}, word -> word in ({word_literals})), 0)), 0)"
    # ``reach`` is the number of characters, from the current position on, covered by a word matched so far.
    covered_chars = f"""aggregate(
        transform({lookaheads}, piece -> {longest_match}),
        named_struct('reach', 0, 'covered', 0),
        (so_far, size) -> named_struct(
            'reach', greatest(so_far.reach - 1, size), 'covered', so_far.covered + int(so_far.reach > 1 or size > 0)),
        so_far -> so_far.covered)"""
    return F.try_divide(F.expr(covered_chars), F.length("candidate"))


def _context_features() -> dict[str, Column]:
    """Build features from the path, the identifier preceding the candidate and the other words on its line."""
    before = F.lower(F.substring_index("before", "\n", -1))
    after = F.lower(F.substring_index("after", "\n", 1))
    identifier = F.regexp_extract(before, r"([\w-]+)\W*\z", 1)
    context = F.concat_ws(" ", before, after)
    return {
        "secret_path": F.lower("path").rlike(SECRET_PATHS),
        "harmless_path": F.lower("path").rlike(HARMLESS_PATHS),
        "is_assigned": before.rlike(r"""[=:] *["']?\z"""),
        "follows_user_name": before.rlike(r"://[^\s/:@]*:\z"),
        "follows_key_heading": F.col("before").rlike(r"PRIVATE KEY-+\s*\z"),
        "secret_name": identifier.rlike(SECRET_WORDS),
        "identifier_name": identifier.rlike(IDENTIFIER_WORDS),
        "secret_neighbours": F.regexp_count(context, F.lit(SECRET_WORDS)),
        "identifier_neighbours": F.regexp_count(context, F.lit(IDENTIFIER_WORDS)),
        "placeholder_words": F.regexp_count(
            F.lower("candidate"), F.lit(PLACEHOLDER_WORDS)
        ),
    }


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert a tree's ``toDebugString`` lines to SQL. An ``Else`` line separates the branches of each ``If``."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.split()[1]}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (.+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return f"if(features.{feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"
